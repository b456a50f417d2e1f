"""The whole application: one input stream feeding the statistics and the
alert outputs.

Started with seven positional arguments::

    python -m blotter.streaming.app <bootstrap-servers> <input-topic> <output-topic> \\
        <alerts-topic> <codes-path> <D> <P> [batch|record|final] [event|ingest]

With ``landed`` as the bootstrap servers, the three topics are folders of
landed Parquet topic files instead of Kafka topics.  ``codes-path`` is the
lookup CSV file (or a Parquet table of lookup rows).  State and progress are
kept below ``spark.checkpoint.dir`` under a fixed application id, so
restarting the application continues its counts.  The optional eighth and
ninth arguments choose how results are emitted (see :func:`start_pipeline`)
and whether windows follow event time or ingestion time.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.operators import messages as M
from blotter.session import run_dir, shared_dir, use_utc
from blotter.sources.codes import code_table, read_code_file
from blotter.sources.topic import read_topic, stream_landed_topic
from blotter.streaming import final_alerts as FA
from blotter.streaming import jobs as J
from blotter.streaming import per_record as PR

APPLICATION_ID = "report-stream-app"
LANDED = "landed"
# Most files or records that one micro-batch takes, so that a first run over a
# long history proceeds in steps.
BATCH_FILES, BATCH_RECORDS = 100, 1_000_000


def load_codes(spark: SparkSession, path: str) -> DataFrame:
    """The clean lookup from a CSV file or a Parquet table of lookup rows.

    A CSV file is read once into a table: its lines are numbered as they are
    read, which Spark does not allow inside a streaming query."""
    if not path.endswith(".parquet"):
        loaded = run_dir(spark, "offence-codes")
        read_code_file(spark, path).write.parquet(loaded)
        path = loaded
    return code_table(spark.read.parquet(path))


def check_modes(emit: str, time_basis: str) -> None:
    """Raise an error for modes that do not exist."""
    if emit not in ("batch", "record", "final") or time_basis not in ("event", "ingest"):
        raise ValueError(f"unknown mode: {emit} {time_basis}")


def start_pipeline(records: DataFrame, codes: DataFrame, state: str, stats_out: str,
                   alerts_out: str, days: int = 7, threshold: float = 40.0, emit: str = "batch",
                   time_basis: str = "event", available_now: bool = False,
                   stats_kafka: tuple[str, str] | None = None,
                   alerts_kafka: tuple[str, str] | None = None) -> list[StreamingQuery]:
    """Start the statistics and alert outputs over one input stream.

    ``emit`` chooses how results leave the job: ``"batch"`` emits the groups
    and windows each micro-batch changed (early alerts included);
    ``"record"`` emits one update per input record; ``"final"`` emits each
    window's alert once, when it closes, dropping late records.  Malformed
    records always go to a quarantine table.  The Kafka topics, if given, get
    the same messages in every mode.
    """
    check_modes(emit, time_basis)
    queries = []
    if emit == "record":
        stats = PR.running_stats_stream(records, codes)
        alerts = PR.running_alerts_stream(records, codes, days, threshold, time_basis)
        queries.append(PR.start_per_record(stats, f"{stats_out}/updates",
                                           f"{state}/checkpoints/stats", available_now,
                                           shape=M.stats_changelog_messages, kafka=stats_kafka))
        queries.append(PR.start_per_record(alerts, f"{alerts_out}/updates",
                                           f"{state}/checkpoints/alerts", available_now,
                                           shape=M.alert_changelog_messages, kafka=alerts_kafka))
    else:
        queries.append(J.start_monthly_stats(records, codes, stats_out, f"{state}/checkpoints/stats",
                                             available_now=available_now, kafka=stats_kafka))
        if emit == "final":
            queries.append(FA.start_final_alerts(records, codes, alerts_out,
                                                 f"{state}/checkpoints/alerts", days=days,
                                                 threshold=threshold, available_now=available_now,
                                                 kafka=alerts_kafka, time_basis=time_basis))
        else:
            queries.append(J.start_window_stats(records, codes, alerts_out,
                                                f"{state}/checkpoints/alerts", days=days,
                                                threshold=threshold, time_basis=time_basis,
                                                available_now=available_now, kafka=alerts_kafka))
    queries.append(J.start_rejects(records, f"{state}/rejects", f"{state}/checkpoints/rejects",
                                   available_now=available_now))
    return queries


def start_app(spark: SparkSession, servers: str, input_topic: str, output_topic: str,
              alerts_topic: str, codes_path: str, days: int, threshold: float,
              state: str | None = None, available_now: bool = False,
              input_glob: str = "*.parquet", emit: str = "batch",
              time_basis: str = "event") -> list[StreamingQuery]:
    """Start the application over one input stream: statistics, alerts and
    the quarantine of malformed records."""
    use_utc(spark)
    state = state or f"{shared_dir(spark)}/{APPLICATION_ID}"
    codes = load_codes(spark, codes_path)
    if servers == LANDED:
        records = stream_landed_topic(spark, input_topic, input_glob, BATCH_FILES)
        return start_pipeline(records, codes, state, output_topic, alerts_topic, days, threshold,
                              emit, time_basis, available_now)
    records = read_topic(spark, servers, input_topic, max_offsets_per_trigger=BATCH_RECORDS)
    return start_pipeline(records, codes, state, f"{state}/stats", f"{state}/alerts", days,
                          threshold, emit, time_basis, available_now,
                          (servers, output_topic), (servers, alerts_topic))


def main(argv: list[str]) -> int:
    if len(argv) < 7:
        print("usage: app <bootstrap-servers> <input-topic> <output-topic> <alerts-topic> "
              "<codes-path> <D> <P> [batch|record|final] [event|ingest]", file=sys.stderr)
        return 1
    servers, input_topic, output_topic, alerts_topic, codes_path = argv[:5]
    days, threshold = int(argv[5]), float(argv[6])
    emit = argv[7] if len(argv) > 7 else "batch"
    time_basis = argv[8] if len(argv) > 8 else "event"
    check_modes(emit, time_basis)
    spark = SparkSession.builder.appName(APPLICATION_ID).getOrCreate()
    start_app(spark, servers, input_topic, output_topic, alerts_topic, codes_path, days, threshold,
              emit=emit, time_basis=time_basis)
    spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
