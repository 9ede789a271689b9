"""Running streaming queries and reading back what they committed.

A query writes through a checkpointed sink, so a stopped and restarted run resumes
from the last committed batch without loss or repeats. `trigger=None` processes
everything available and stops (a bounded replay); a processing-time interval such
as '1 second' runs until stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cairn.session import run_dir


def places(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where a job writes and saves its progress: as given, or in a new folder for this run.

    A job that is to resume after a stop needs both.
    """
    if (out is None) != (checkpoint is None):
        raise ValueError("give both an output folder and a checkpoint, or neither")
    work = run_dir(spark, name)
    return out or f"{work}/out", checkpoint or f"{work}/checkpoint"


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None,
          path: str | None = None, wait: bool | None = None) -> StreamingQuery:
    """Start the query with its checkpoint.

    A bounded run (`trigger=None`) is waited for by default; a processing-time
    query is returned running unless `wait` is set.
    """
    writer = apply_trigger(writer.option("checkpointLocation", checkpoint), trigger)
    query = writer.start(path) if path else writer.start()
    if wait is None:
        wait = trigger is None
    if wait:
        query.awaitTermination()
    return query


def parquet_sink(df: DataFrame, out: str, checkpoint: str, mode: str = "append",
                 trigger: str | None = None, partition_by: list[str] | None = None,
                 wait: bool | None = None) -> StreamingQuery:
    """Write a stream to Parquet files; the sink's commit log makes the output exactly-once."""
    writer = df.writeStream.outputMode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, checkpoint, trigger, path=out, wait=wait)


def foreach_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append", trigger: str | None = None, wait: bool | None = None) -> StreamingQuery:
    """Hand every micro-batch to `handler(batch, batch_id)`.

    A batch can be handed over again after a failure, so handlers must make a
    repeated batch replace its own earlier output.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(handler)
    return start(writer, checkpoint, trigger, wait=wait)


def batch_folder(out: str, batch_id: int) -> str:
    """The folder a replay-safe handler writes batch `batch_id` into."""
    return os.path.join(out, f"batch_id={batch_id}")


def close_open_windows(batch_source: DataFrame, build: Callable[[DataFrame], DataFrame], time_col: str,
                       emitted: DataFrame, window_length: str, keys: list[str],
                       end_col: str = "window_end") -> DataFrame:
    """Windows an append-mode stream has not emitted yet, computed in batch.

    An append-mode aggregation emits each window once, when the watermark passes its
    end, so every window is either emitted (and final) or still open. Open windows
    end after the watermark, which is at least the latest emitted end, so their rows
    are no older than that end minus one window length: only that slice of the
    source is aggregated, and windows already emitted are removed by a NULL-safe
    anti-join on `keys`.
    """
    latest = emitted.agg(F.max(end_col)).first()[0]
    if latest is None:
        return build(batch_source)
    since = F.lit(latest) - F.expr(f"INTERVAL {window_length}")
    computed = build(batch_source.filter(F.col(time_col) >= since)).alias("c")
    done = emitted.filter(F.col(end_col) > since).select(*keys).alias("e")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
    return computed.join(done, cond, "left_anti")


def windowed_aggregate(stream: DataFrame, batch_source: DataFrame, build: Callable[[DataFrame], DataFrame],
                       time_col: str, lateness: str, window_length: str, out: str, checkpoint: str,
                       keys: list[str] | None = None) -> DataFrame:
    """Run an event-time window aggregation as an append-mode stream and return all windows.

    `build` turns a DataFrame of source rows into aggregated rows carrying
    `window_start` and `window_end` plus the grouping `keys` (default: just
    `window_start`); it is applied to the watermarked stream and, for the windows
    still open when a bounded replay ends, to a slice of the batch source. Each
    window is written once, when it is final; a restarted run resumes from the
    checkpoint.
    """
    agg = build(stream.withWatermark(time_col, lateness))
    parquet_sink(agg, out, checkpoint, mode="append")
    emitted = stream.sparkSession.read.schema(agg.schema).parquet(out)
    tail = close_open_windows(batch_source, build, time_col, emitted, window_length, keys or ["window_start"])
    return emitted.unionByName(tail)
