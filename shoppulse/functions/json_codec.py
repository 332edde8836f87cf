"""JSON encoding and strict decoding of event and changelog records.

Decoding parses each record once into a VARIANT and checks the JSON kind of every
declared field on the JVM side, so quoted numbers, objects in string fields and
unparsable times are caught without a Python UDF. Unknown fields are ignored and
field names are case-sensitive; a missing or JSON-null field decodes to NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of event times on the wire: UTC, optional fraction of 1 to 3 digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$"
EVENT_TIME_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]XXX"
EVENT_TIME_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# JSON kinds as reported by schema_of_variant.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_NULL = "VOID"

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def parse_event_time(text: Column) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm:ss[.f{1,3}]' as UTC; anything else gives NULL.

    The explicit zero offset makes the instant independent of the session time zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(EVENT_TIME_PARSE_FORMAT))
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


# Spark's JSON parsers stop after the first complete value and ignore what follows,
# so '{} {}' or '{"a":1} junk' would parse. The record is therefore parsed inside an
# array followed by a sentinel element: it is a single value exactly when the array
# holds that value and then the sentinel. A stray ']' in the record could close the
# array early, so records containing ']' are confirmed with a second sentinel; no
# text can satisfy both.
_SENTINEL_A = "end-of-record-a"
_SENTINEL_B = "end-of-record-b"


def _wrapped(value: Column, sentinel: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{sentinel}"]')))


def _ends_with(wrapped: Column, sentinel: str) -> Column:
    second = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(sentinel)
    no_third = F.schema_of_variant(F.try_variant_get(wrapped, "$[2]", "variant")).isNull()
    return second & no_third


def _kind(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$[0].{field}", "variant"))


def _get(doc: Column, field: str, type_name: str) -> Column:
    # try_: a value out of the target range must mark the record malformed, not fail the job.
    return F.try_variant_get(doc, f"$[0].{field}", type_name)


def _field_value(doc: Column, kind: Column, name: str, data_type: T.DataType) -> Column:
    """The typed value of one declared field, NULL when absent, JSON null or of the wrong kind."""
    if isinstance(data_type, T.StringType):
        return F.when(kind == "STRING", _get(doc, name, "string"))
    if isinstance(data_type, T.TimestampType):
        return parse_event_time(F.when(kind == "STRING", _get(doc, name, "string")))
    if isinstance(data_type, T.LongType):
        return F.when(kind.isin(*_INTEGER_KINDS), _get(doc, name, "bigint"))
    if isinstance(data_type, T.IntegerType):
        wide = F.when(kind.isin(*_INTEGER_KINDS), _get(doc, name, "bigint"))
        return F.when(wide.between(_INT32_MIN, _INT32_MAX), wide.cast("int"))
    if isinstance(data_type, T.DoubleType):
        numeric = kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
        return F.when(numeric, _get(doc, name, "double"))
    raise TypeError(f"unsupported field type {data_type!r} for {name}")


def _field_ok(kind: Column, value: Column) -> Column:
    """A declared field is fine when absent, JSON null, or decoded to a value of its kind."""
    return kind.isNull() | (kind == _JSON_NULL) | value.isNotNull()


def decode_json_records(df: DataFrame, schema: T.StructType, value_col: str = "value") -> DataFrame:
    """Decode a JSON text column against a declared schema.

    Returns df with ``well_formed`` and the schema's fields added (all NULL when the
    record is malformed). A record is well formed exactly when its text is one JSON
    object (white space around it allowed, nothing else) whose declared fields, where
    present and not null, have the declared kind.
    """
    decoded = decode_json_records_by_kind(df, {"_": schema}, F.lit("_"), value_col)
    return decoded.select(*df.columns, "well_formed", *[F.col(f"row__.{f.name}").alias(f.name) for f in schema.fields])


def decode_json_records_by_kind(
    df: DataFrame, schemas: Mapping[str, T.StructType], kind_of_record: Column, value_col: str = "value"
) -> DataFrame:
    """Decode records of several kinds in one pass, each against its own declared schema.

    ``kind_of_record`` names each record's schema (for instance its topic). Returns df
    with ``well_formed`` and one struct column ``row_<kind>`` per schema, set only for
    well-formed records of that kind. The text is parsed once, and the JSON kind of
    every declared field name is computed once, in stacked projections.
    """
    value = F.col(value_col)
    keep = df.columns
    parsed = df.select("*", kind_of_record.alias("_record_kind"), _wrapped(value, _SENTINEL_A).alias("_doc"))
    doc = F.col("_doc")
    single = _ends_with(doc, _SENTINEL_A) & F.when(F.instr(value, "]") == 0, F.lit(True)).otherwise(
        _ends_with(_wrapped(value, _SENTINEL_B), _SENTINEL_B)
    )
    is_object = doc.isNotNull() & single & value.rlike(r"^[ \t\r\n]*\{")
    names = sorted({f.name for s in schemas.values() for f in s.fields})
    kinds = parsed.select("*", is_object.alias("_is_object"), *[_kind(doc, n).alias(f"_kind_{n}") for n in names])
    slots: dict[tuple[str, str], int] = {}
    values = []
    for sch in schemas.values():
        for f in sch.fields:
            key = (f.name, f.dataType.simpleString())
            if key not in slots:
                slots[key] = len(slots)
                kind = F.col(f"_kind_{f.name}")
                values.append(_field_value(doc, kind, f.name, f.dataType).alias(f"_value_{slots[key]}"))
    # Values are materialised first; each check then reads its value column instead of
    # evaluating the value again inside a short-circuit condition.
    valued = kinds.select(*keep, "_record_kind", "_is_object", *[F.col(f"_kind_{n}") for n in names], *values)
    typed = valued.select(
        *keep,
        "_record_kind",
        "_is_object",
        *[F.col(f"_value_{i}") for i in slots.values()],
        *[_field_ok(F.col(f"_kind_{name}"), F.col(f"_value_{i}")).alias(f"_ok_{i}") for (name, _), i in slots.items()],
    )
    ok_by_kind = {
        kind: _all([F.col("_is_object"), *[F.col(f"_ok_{slots[(f.name, f.dataType.simpleString())]}") for f in s.fields]])
        for kind, s in schemas.items()
    }
    well_formed = F.lit(False)
    for kind, ok in ok_by_kind.items():
        well_formed = F.when(F.col("_record_kind") == kind, F.coalesce(ok, F.lit(False))).otherwise(well_formed)
    rows = [
        F.when(
            (F.col("_record_kind") == kind) & F.coalesce(ok_by_kind[kind], F.lit(False)),
            F.struct(*[F.col(f"_value_{slots[(f.name, f.dataType.simpleString())]}").alias(f.name) for f in s.fields]),
        ).alias(f"row_{kind}")
        for kind, s in schemas.items()
    ]
    return typed.select(*keep, well_formed.alias("well_formed"), *rows)


def _all(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def encode_json_object(columns: Iterable[Column | str]) -> Column:
    """JSON object text of the given columns; NULL is written as JSON null.

    Timestamps are written as UTC 'yyyy-MM-dd HH:mm:ss.SSS'.
    """
    return F.to_json(
        F.struct(*columns),
        {"ignoreNullFields": "false", "timestampFormat": EVENT_TIME_WRITE_FORMAT, "timeZone": "UTC"},
    )


def decode_changelog_value(value: Column, schema: T.StructType) -> Column:
    """Struct of a changelog value written by this library (lenient: bad fields become NULL)."""
    return F.from_json(
        value,
        schema,
        {"mode": "PERMISSIVE", "timestampFormat": EVENT_TIME_WRITE_FORMAT, "timeZone": "UTC"},
    )
