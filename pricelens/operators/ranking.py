"""Positions (1-based ranks) over sorted results, computed without a single-task sort.

``Window.orderBy`` with no partition moves every row into one task, and a
window partitioned by a group puts a hot group into one task. ``rank_rows``
instead range-partitions the rows on ``(group, order)`` so even one huge
group is split over many tasks, numbers rows inside each partition, and adds
the count of the group's rows in earlier partitions, taken from a small
per-partition count table. The order columns must end in a unique key so the
order is total and positions are stable across recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``group``.

    Groups compare null-safe. The sorted rows are stored with their numbers in the
    shared checkpoint folder so that the positions and the per-partition counts
    come from exactly the same numbering, also after a lost executor.
    """
    n = partitions or shuffle_partitions(df)
    group_sort = [F.col(g).asc_nulls_first() for g in group]
    cols = df.columns
    numbered = stored(
        df.repartitionByRange(n, *group_sort, *order)
        .sortWithinPartitions(*group_sort, *order)
        .withColumn("_rid", F.monotonically_increasing_id()),
        "ranked",
    )
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(pid.alias("_pid"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(local).alias("_first")
    )
    earlier = Window.partitionBy(*[f"_g{i}" for i in range(len(group))]).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    cond = pid == F.col("_pid")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return numbered.join(offsets, cond, "inner").select(
        *cols, (F.col("_before") + local - F.col("_first") + F.lit(1)).cast("long").alias(name)
    )


def page_bounds(page: int, size: int) -> tuple[int, int]:
    """First and last position of a 1-based page."""
    return (page - 1) * size + 1, page * size


def page_of(df: DataFrame, order: Sequence[Column], page: int, size: int = 10, name: str = "position") -> DataFrame:
    """One 1-based page of ``df`` in ``order``; a page or size below 1 gives no rows.

    Every page comes from ``rank_rows``, so the last page of a long result costs each
    task no more than the first.
    """
    if page < 1 or size < 1:
        return df.withColumn(name, F.lit(None).cast("long")).where(F.lit(False))
    first, last = page_bounds(page, size)
    return rank_rows(df, order, name=name).where(F.col(name).between(first, last))
