"""Columns computed from whole texts in Arrow batches, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from blotter.session import run_dir


def text_function(compute: Callable, returns: str, arrow_type: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to each text of a column.

    ``returns`` is the result as Spark DDL, ``arrow_type`` the same type for
    Arrow. Texts are read one by one, so a batch never exists twice. The
    function counts as non-deterministic: Spark then keeps it in one place of
    the plan instead of running it again for every column taken from it.
    """
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((compute(x.as_py() or "") for x in texts), arrow_type, size=len(texts))

    def column(texts: Column) -> Column:
        return arrow_udf(run, returns).asNondeterministic()(texts)

    return column


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from the table: nothing before it runs twice, and a
    lost executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
