"""The offence-code lookup.

The lookup file has the header ``IUCR,PRIMARY DESCRIPTION,SECONDARY
DESCRIPTION,INDEX CODE``.  Codes are padded on the lookup side only (one
leading zero when shorter than four characters) and the later line wins when
two lines share a padded code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.text import pad_code, split_fields

CODE_COLUMNS = ["code", "primary_description", "secondary_description", "index_code"]

_CSV_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("primary_description", T.StringType()),
    T.StructField("secondary_description", T.StringType()),
    T.StructField("index_code", T.StringType()),
])


def _latest_per_code(rows: DataFrame) -> DataFrame:
    """One row per padded code: the one with the highest line number."""
    padded = rows.withColumn("code", pad_code("code"))
    winner = F.max_by(F.struct(*CODE_COLUMNS[1:]), F.col("line_no"))
    return (padded.groupBy("code").agg(winner.alias("w"))
            .select("code", *[F.col(f"w.{c}").alias(c) for c in CODE_COLUMNS[1:]]))


def code_table(codes: DataFrame) -> DataFrame:
    """Clean lookup from rows holding ``line_no`` and the four CSV fields
    parsed with standard quoting.  Values are kept verbatim."""
    return _latest_per_code(codes.select("line_no", *CODE_COLUMNS))


def code_table_four_fields(codes: DataFrame) -> DataFrame:
    """Lookup loaded by splitting each raw ``line`` on every comma (quotes
    are ordinary characters) and keeping only lines with exactly four
    fields, as a naive loader does; quoted sub-categories holding commas are
    lost."""
    parts = codes.select("line_no", split_fields(F.col("line")).alias("f"))
    kept = parts.where(F.size("f") == 4).select(
        "line_no", *[F.col("f")[i].alias(c) for i, c in enumerate(CODE_COLUMNS)])
    return _latest_per_code(kept)


def read_code_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV file into ``line_no, line`` plus the four fields.

    Raises when the file cannot be read, instead of carrying on with an empty
    lookup.  Fields are parsed with standard CSV quoting and kept verbatim;
    an empty field stays an empty text.
    """
    from blotter.sources.files import read_report_files

    folder, _, name = path.rpartition("/")
    lines = read_report_files(spark, folder or ".", name)
    if lines.limit(1).count() == 0:
        raise FileNotFoundError(f"offence-code lookup {path} is missing or empty")
    # CSV records may end in CRLF; the carriage return is not part of a field.
    body = lines.where(F.col("line_no") > 1).withColumn("line", F.regexp_replace("line", "\r\\z", ""))
    return parse_code_lines(body)


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Split raw lookup lines (``line_no, line``) into the four fields with
    standard CSV quoting (a doubled quote stands for one, a backslash for
    itself), verbatim; an empty field is an empty text."""
    parsed = F.from_csv(F.col("line"), _CSV_SCHEMA.simpleString(), {"escape": '"'})
    return lines.select("line_no", "line", parsed.alias("p")).select(
        "line_no", "line", *[F.coalesce(F.col(f"p.{c}"), F.lit("")).alias(c) for c in CODE_COLUMNS])
