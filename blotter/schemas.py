"""Record schemas shared by the jobs, in declaration order."""

from pyspark.sql import types as T

# A landed topic record: what a Kafka source yields, plus the append time.
TOPIC_RECORD = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

# A landed record of the two output topics.
RESULT_RECORD = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

# One physical line of an incoming report file.
FILE_LINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
])

# Monthly statistics message value, field order as published.
STATS_FIELDS = ["Month", "District", "PrimaryDescription",
                "TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes"]
STATS_VALUE = T.StructType([
    T.StructField("Month", T.StringType()),
    T.StructField("District", T.StringType()),
    T.StructField("PrimaryDescription", T.StringType()),
    T.StructField("TotalCrimes", T.LongType()),
    T.StructField("Arrests", T.LongType()),
    T.StructField("DomesticCrimes", T.LongType()),
    T.StructField("FBICrimes", T.LongType()),
])

# Alert message value, field order as published.
ALERT_FIELDS = ["start", "end", "district", "fbiCrimes", "totalCrimes", "percentage"]
ALERT_VALUE = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("fbiCrimes", T.LongType()),
    T.StructField("totalCrimes", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])

# Columns of an enriched incident, as the intake publishes it.
INCIDENT_COLUMNS = ["topic_partition", "topic_offset", "ID", "IUCR", "Arrest", "Domestic",
                    "District", "PrimaryDescription", "is_index", "event_time", "Month"]

# The four counters every statistic carries.
COUNTERS = ["TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes"]
