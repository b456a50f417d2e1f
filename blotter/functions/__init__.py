"""Column expressions used by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation; none is a Python UDF."""

from blotter.functions.text import (
    field, parse_flag, pad_code, split_fields, string_hash,
)
from blotter.functions.time import (
    WEEK, epoch_millis_text, event_time, month_label, utc_text, window_of,
)
from blotter.functions.encoding import decode_json, percentage, to_json_object

__all__ = [
    "WEEK", "decode_json", "epoch_millis_text", "event_time", "field", "month_label",
    "pad_code", "parse_flag", "percentage", "split_fields", "string_hash", "to_json_object",
    "utc_text", "window_of",
]
