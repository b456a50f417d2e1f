"""Batch-id keyed sinks and readers of their latest state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH}={batch_id}"


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay of the same
    batch replaces them."""
    batch.write.mode("overwrite").parquet(batch_path(path, batch_id))


def nothing_written(error: AnalysisException) -> bool:
    """Whether reading failed because the folder does not exist or holds no data yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Everything a sink has written (for batch-id keyed sinks with their
    ``batch_id``), or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None


def read_state(spark: SparkSession, path: str, before: float = inf) -> tuple[str, Row] | None:
    """Folder and mark of the latest state that a job saved for a batch ``before`` the given one, or None."""
    found = []
    for slot in (0, 1):
        marks = read_batches(spark, f"{path}/{slot}/mark")
        mark = marks.first() if marks is not None else None
        if mark and mark[BATCH] < before:
            found.append((mark[BATCH], f"{path}/{slot}", mark))
    return max(found)[1:] if found else None


def save_state(path: str, last: tuple[str, Row] | None, tables: dict[str, DataFrame], mark: DataFrame) -> str:
    """Save a job's state after the ``last`` one, which its tables may be made from, and return its folder.

    States alternate between two folders, so older ones don't pile up and a
    replayed batch starts again from the one before it. The mark, one row with
    the batch's number, goes last: a state without its own mark is never read.
    """
    folder = f"{path}/{1 if last and last[0].endswith('/0') else 0}"
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    mark.write.mode("overwrite").parquet(f"{folder}/mark")
    return folder


def latest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH,)) -> DataFrame:
    """The row with the highest ``order`` per key."""
    value_cols = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def merge_into_partitions(batch: DataFrame, merged: Callable[[DataFrame], DataFrame], table_path: str,
                          merged_path: str, batch_id: int, partition: str) -> None:
    """Replace the partitions of a table that a micro-batch touches.

    ``merged`` makes their new version from the batch. It is first kept at
    ``merged_path``, in place of an earlier batch's, with the batch's number once
    it is complete. If that number is there already, the rows are taken from there
    instead of being merged again, so a replay after an interruption writes whole
    partitions, whatever state the table was left in.
    """
    spark = batch.sparkSession
    complete = read_batches(spark, f"{merged_path}/complete")
    if complete is None or complete.first()[BATCH] != batch_id:
        batch = batch.persist()
        merged(batch).write.mode("overwrite").parquet(f"{merged_path}/rows")
        batch.unpersist()
        spark.range(batch_id, batch_id + 1).toDF(BATCH).write.mode("overwrite").parquet(f"{merged_path}/complete")
    else:
        # A stream saves its state while a batch is read, so a replayed batch is read too.
        batch.write.format("noop").mode("overwrite").save()
    replace_partitions(spark.read.parquet(f"{merged_path}/rows"), table_path, partition)


def replace_partitions(rows: DataFrame, table_path: str, partition: str) -> None:
    """Replace the partitions of a table that ``rows`` fall into."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table_path))
