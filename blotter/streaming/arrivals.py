"""Processing a stream's records in arrival order, wherever its micro-batches are cut.

Micro-batches end where files or offset limits happen to end, so they need not
follow arrival order.  Two things are therefore kept apart:

* **Landing.**  Every micro-batch writes its records to a folder of their own.
* **Releasing.**  Records leave in arrival order, once every partition has
  delivered something newer.  A run until caught up releases once, at its end,
  when all files are in; a continuous one after every micro-batch.  A partition
  that has fallen silent holds the others up for ``max_wait`` at most.

Records that are still held are saved with every release, so a restart
continues with them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.streaming.jobs import start_writer
from blotter.streaming.sinks import BATCH, batch_path, read_batches, read_state, save_state, write_batch

MAX_WAIT = dt.timedelta(hours=1)
#: Takes released records and the release's number. An interrupted release is done again under its number.
Step = Callable[[DataFrame, int], None]
_MARK = f"{BATCH} long, landed long, newest map<int,long>"


class CatchUp:
    """A streaming query that runs until caught up, and then releases the records it has landed."""

    def __init__(self, query: StreamingQuery, release: Callable[[], None]):
        self._query, self._release = query, release

    def awaitTermination(self) -> None:
        self._query.awaitTermination()
        if self._query.exception() is None:
            self._release()

    def exception(self):
        return self._query.exception()


def start_in_order(records: DataFrame, step: Step, checkpoint: str, available_now: bool = False,
                   processing_time: str | None = None, max_wait: dt.timedelta = MAX_WAIT) -> StreamingQuery | CatchUp:
    """Start a query that hands ``records``, which carry their arrival position, to ``step`` in arrival order."""
    spark, state = records.sparkSession, f"{checkpoint}-arrivals"

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{state}/landed", batch_id)
        if not available_now:
            release(spark, state, step, batch_id, max_wait)

    def release_all() -> None:
        landed = read_batches(spark, f"{state}/landed")
        last = landed.agg(F.max(BATCH)).first()[0] if landed is not None else None
        if last is not None:
            release(spark, state, step, last, None)

    query = start_writer(records.writeStream.foreachBatch(land), checkpoint, available_now, processing_time)
    return CatchUp(query, release_all) if available_now else query


def release(spark: SparkSession, state: str, step: Step, batch_id: int, max_wait: dt.timedelta | None) -> None:
    """Hand on the records landed up to ``batch_id`` that no older one can precede any more; all with ``max_wait`` None."""
    last = read_state(spark, f"{state}/saved")
    number, landed, newest = last[1] if last else (-1, -1, {})
    new = [batch_path(f"{state}/landed", i) for i in range(landed + 1, batch_id + 1)]
    parts = [spark.read.parquet(*new)] if new else []
    if last:
        parts.append(spark.read.parquet(f"{last[0]}/held"))
    if not new and (max_wait is not None or parts[0].isEmpty()):
        return
    waiting = parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0]

    ready, held = waiting, waiting.limit(0)
    if max_wait is not None:
        latest = waiting.groupBy("topic_partition").agg(F.max(F.unix_micros("ingest_time"))).collect()
        newest = newest | {partition: max(t, newest.get(partition, t)) for partition, t in latest}
        if newest:
            passed = max(min(newest.values()), max(newest.values()) - max_wait // dt.timedelta(microseconds=1))
            is_ready = F.unix_micros("ingest_time") < passed
            ready, held = waiting.where(is_ready), waiting.where(~is_ready)
    step(ready, number + 1)
    save_state(f"{state}/saved", last, {"held": held}, spark.createDataFrame([(number + 1, batch_id, newest)], _MARK))
