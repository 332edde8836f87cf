"""Running a Python function over column batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def with_columns(
    df: DataFrame,
    keep: list[str],
    inputs: list[str],
    function: Callable[..., list],
    fields: str,
    prepared: bool = False,
) -> DataFrame:
    """The columns ``keep`` plus those that ``function`` computes, row by row in batches.

    ``function`` gets one list per input column and returns one list (or array) per
    declared field, in the order of ``fields`` (a DDL string). If it is ``prepared`` in the
    task, it is called once without arguments and returns the function for the batches. A
    kept column with the name of a computed one is replaced by it.
    """
    added = T.StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    keep = [c for c in keep if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in keep] + list(added))
    arrow = to_arrow_schema(schema)
    types = [arrow.field(len(keep) + i).type for i in range(len(added))]
    names = list(dict.fromkeys(keep + inputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = function() if prepared else function
        for batch in batches:
            columns = [batch.column(names.index(c)) for c in keep]
            values = compute(*(batch.column(names.index(c)).to_pylist() for c in inputs))
            made = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns + made, schema=arrow)

    return df.select(*(df[f"`{c}`"] for c in names)).mapInArrow(run, schema)
