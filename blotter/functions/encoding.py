"""JSON rendering and decoding of message values, and the alert share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def to_json_object(*cols: Column | str) -> Column:
    """A JSON object of the given columns in order; null fields are written
    as ``null`` rather than omitted."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def decode_json(value: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON object by field name.

    The result struct carries the schema's fields plus ``_corrupt_record``,
    which holds the raw text when the value is not exactly one well-formed
    object.  Unknown fields are ignored; white space does not matter; a field
    whose value does not fit its type, such as text for a number, is read if it
    can be converted and null otherwise.  A null value gives a null struct.
    """
    value = F.col(value) if isinstance(value, str) else value
    # Inside brackets, trailing text is malformed and a second object is a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    is_object = F.try_variant_get(parsed, "$[0]", "map<string,variant>").isNotNull()
    good = F.coalesce((F.size(elements) == 1) & is_object, F.lit(False))
    fields = [F.when(good, F.try_variant_get(parsed, f"$[0].{f.name}", f.dataType.simpleString())).alias(f.name)
              for f in schema.fields]
    return F.when(value.isNotNull(), F.struct(*fields, F.when(~good, value).alias(CORRUPT)))


def percentage(index_count: Column | str, total: Column | str) -> Column:
    """Share of index crimes in percent: the count converted to double,
    divided by the total, times one hundred, unrounded."""
    i = F.col(index_count) if isinstance(index_count, str) else index_count
    t = F.col(total) if isinstance(total, str) else total
    return (i.cast("double") / t) * F.lit(100.0)
