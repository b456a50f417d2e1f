"""Small builders for test inputs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import TOPIC_RECORD

BASE = dt.datetime(2001, 1, 1)


def topic(spark: SparkSession, lines: list, start: dt.datetime = BASE,
          step: dt.timedelta = dt.timedelta(minutes=1), partition: int = 0) -> DataFrame:
    """Topic records for the given line values, appended one ``step`` apart."""
    rows = [(i, partition, None, line, start + i * step) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def codes(spark: SparkSession, rows: list) -> DataFrame:
    """Lookup rows ``(line_no, code, primary, secondary, index)``."""
    data = [(n, ",".join([c, p, s, i]), c, p, s, i) for n, c, p, s, i in rows]
    return spark.createDataFrame(
        data, "line_no int, line string, code string, primary_description string, "
              "secondary_description string, index_code string")


def sorted_rows(df: DataFrame, cols: list | None = None) -> list:
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
