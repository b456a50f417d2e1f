"""Sources: landed topic tables, Kafka topics, report files and the lookup."""

from blotter.sources.codes import code_table, code_table_four_fields, read_code_file
from blotter.sources.topic import read_landed_topic, read_topic, stream_landed_topic, topic_records

__all__ = [
    "code_table", "code_table_four_fields", "read_code_file", "read_landed_topic",
    "read_topic",
    "stream_landed_topic", "topic_records",
]
