"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import shared_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered 1..k in `rank_col`.

    The limit runs as a per-partition top-k merged on one task (at most k rows per
    partition move), so the numbering window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First n rows; with `order_by` the preview is repeatable."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def value_frequency(df: DataFrame, col: str, n_col: str = "n") -> DataFrame:
    """Rows per distinct value of `col` (partially aggregated before the shuffle)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(n_col))


def rank_by_frequency(freq: DataFrame, value_col: str, n_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Number distinct values from most to least frequent, ties by value ascending.

    A global ranking needs one ordering of all distinct values: the sort is a range
    shuffle across all tasks, and the numbering is a running count per range
    partition plus the sizes of the partitions before it. The range-partitioned
    frequencies are checkpointed to the shared folder once, so the per-partition
    counts and the numbering read the very same partitions (and a lost executor
    re-reads them instead of re-sampling the ranges).
    """
    shared_dir(freq.sparkSession)
    ordered = freq.repartitionByRange(F.col(n_col).desc(), F.col(value_col).asc())
    ordered = ordered.sortWithinPartitions(F.col(n_col).desc(), F.col(value_col).asc())
    with_pid = ordered.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = with_pid.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(n_col).desc(), F.col(value_col).asc())))
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_before", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    ranked = local.join(F.broadcast(offsets.select("_pid", "_before")), "_pid")
    return ranked.withColumn(rank_col, (F.col("_before") + F.col("_local")).cast("long")).drop("_pid", "_local", "_before")


def number_in_order(df: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Number the rows of each group from 1 by `order`, without bringing a group into one task.

    Rows are sorted into ranges over all tasks; a range's numbers go on from the rows of its
    groups in earlier ranges.
    """
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(group, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranges.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(group, "_pid", (F.sum("_size").over(Window.partitionBy(group).orderBy("_pid")) - F.col("_size")).alias("_before"))
    local = F.row_number().over(Window.partitionBy(group, "_pid").orderBy(order))
    return (ranges.join(before, [group, "_pid"]).withColumn(out, (F.col("_before") + local).cast("long"))
            .drop("_pid", "_before"))


def group_collect(df: DataFrame, key: str, item: Column | str, out: str = "items",
                  count_col: str | None = None) -> DataFrame:
    """One row per key with its items in one ascending sorted list (and optionally their count)."""
    item_col = F.col(item) if isinstance(item, str) else item
    aggs = [F.sort_array(F.collect_list(item_col)).alias(out)]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return df.groupBy(key).agg(*aggs)


def prior_running_max(df: DataFrame, group: str, order: str, value: str, out: str,
                      block_size: int = 1 << 20) -> DataFrame:
    """Add the maximum of `value` over all rows of the same `group` with a lower `order`.

    A plain window over each group would put a whole group in one task. Instead the
    order key is cut into blocks of `block_size`: block maxima are combined with a
    small window over blocks, and the row-level running maximum is taken only within
    a block, so no task holds more than one block of rows.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    block_max = blocked.groupBy(group, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = block_max.withColumn(
        "_prior", F.max("_bmax").over(Window.partitionBy(group).orderBy("_blk")
                                      .rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    within = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.withColumn("_run", F.max(value).over(within)).join(earlier, [group, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_prior", "_run")).drop("_blk", "_prior", "_run")


def sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int) -> DataFrame:
    """Group each key's rows into sessions: a gap of more than `gap_seconds` between
    consecutive rows (by time) starts a new session.

    Returns key, session_start, session_end (time of the last row) and n. Rows of a key within
    one stretch of `gap_seconds` always share a session, so they are counted first, before
    anything is shuffled. The stretches, of which a key has only as many as its time span
    holds, are then joined to sessions.
    """
    stretch = F.floor(F.unix_micros(F.col(time_col)) / F.lit(gap_seconds * 1_000_000))
    local = df.groupBy(F.col(key).alias("_k"), stretch.alias("_b")).agg(
        F.min(time_col).alias("_s"), F.max(time_col).alias("_e"), F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy("_k").orderBy("_b")
    between = F.unix_micros("_s") - F.unix_micros(F.lag("_e").over(per_key))
    local = local.withColumn("_new", F.when(between.isNull() | (between > gap_seconds * 1_000_000), 1).otherwise(0))
    local = local.withColumn("_sid", F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    merged = local.groupBy("_k", "_sid").agg(F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
                                            F.sum("_n").alias("n"))
    return merged.select(F.col("_k").alias(key), "session_start", "session_end", "n")
