"""Running aggregates over ordered groups of any size.

A window function sorts and walks a whole group in one task. Here the rows of all groups are
sorted across tasks, which cuts a large group into stretches. Running values are computed
within each stretch, and those of the stretches before it, one row each, are added.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import checkpoint_root


# Rows that one task sorts at a time: some 100 MB of memory. Spark's own choice, 64 MB of
# compressed rows, can take ten times that.
ROWS_PER_TASK = 500_000
MOST_TASKS = 20_000


def tasks_for(rows: int) -> int:
    """How many tasks to cut so many rows into; beyond 10 billion rows, tasks grow instead."""
    return max(1, min(MOST_TASKS, -(-rows // ROWS_PER_TASK)))


class Fold(NamedTuple):
    """An aggregate that can be put together from parts: over earlier rows of a stretch, over
    a whole stretch, over the values of earlier stretches, and of the last two with the first."""

    within: Column
    stretch: Column
    stretches: Callable[[Column], Column]
    joined: Callable[[Column, Column], Column]


def greatest(value: Column) -> Fold:
    """The greatest value so far; NULLs are passed over."""
    return Fold(F.max(value), F.max(value), F.max, F.greatest)


def total(value: Column) -> Fold:
    """The sum so far, 0 at first."""
    return Fold(F.sum(value), F.sum(value), F.sum, lambda before, within: F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0)))


def latest(value: Column, order: Sequence[str]) -> Fold:
    """The last value so far that is not NULL, for rows in the given order."""
    last = F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
    return Fold(F.last(value, True), last, lambda c: F.last(c, True), lambda before, within: F.coalesce(within, before))


def in_stretches(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], tasks: int | None = None, combine: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``rows`` plus ``stretch``, which numbers the parts of each group in order.

    ``group`` and ``order`` together must tell rows apart, or equal rows stay in one stretch.
    The result is checkpointed, since another sort could cut it elsewhere.

    ``tasks`` is the number of parts, see ``tasks_for``; without it Spark chooses.
    ``combine`` may sum up rows that agree in group, order and stretch. They are in one task
    already, so that needs no further shuffle.
    """
    checkpoint_root(rows.sparkSession)
    cut = rows.repartitionByRange(*([tasks] if tasks else []), *group, *order).withColumn("stretch", F.spark_partition_id())
    return (combine(cut) if combine else cut).checkpoint()


def with_running(rows: DataFrame, group: Sequence[str], order: Sequence[str], tasks: int | None = None, **folds: Fold) -> DataFrame:
    """Adds a column per fold: its value over the earlier rows of the group, without the row itself.

    ``rows`` come from ``in_stretches`` with the same group and order, and no group column is NULL.
    With ``tasks``, as given there, each task again gets about one stretch.
    """
    part = [*group, "stretch"]
    earlier = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stretches_before = Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy(*part).agg(*(fold.stretch.alias(name) for name, fold in folds.items()))
    starts = stretches.select(*part, *(fold.stretches(F.col(name)).over(stretches_before).alias(f"{name}_before") for name, fold in folds.items()))
    joined = (rows.repartition(tasks, *part) if tasks else rows).join(starts, part)
    values = [fold.joined(F.col(f"{name}_before"), fold.within.over(earlier)).alias(name) for name, fold in folds.items()]
    return joined.select(*(joined[c] for c in rows.columns), *values)
