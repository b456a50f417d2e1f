"""Text expressions: field splitting, flags, code padding and the key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma after removing all trailing commas.

    Quotes and carriage returns are ordinary characters.  ``\\z`` anchors at
    the very end of the text, so a line ending in ``,,,\\r`` keeps its fields.
    A line made only of commas, or an empty line, yields ``[""]``.
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def field(fields: Column | str, index: int) -> Column:
    """The zero-based ``index``-th field, or null when the line is shorter."""
    return F.get(fields, index)


def parse_flag(text: Column) -> Column:
    """True exactly when the text equals ``true`` in any case; never null."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def pad_code(code: Column | str) -> Column:
    """Offence-code padding of the lookup side: a code shorter than four
    characters gets exactly one leading zero; longer codes are unchanged."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(F.length(c) < 4, F.concat(F.lit("0"), c)).otherwise(c)


_TWO_32 = 4294967296
_TWO_31 = 2147483648


def string_hash(text: Column | str) -> Column:
    """Signed 32-bit string hash as decimal text.

    ``h = 0``, then ``h = 31 * h + u`` for every UTF-16 code unit ``u``,
    wrapping modulo 2^32 into the signed range; ``hello`` gives ``99162322``.
    The code units come from the UTF-16BE encoding, four hex digits each, and
    the fold runs as a higher-order function on the JVM.
    """
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("long"), F.lit(_TWO_32)),
    )
    signed = F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded)
    return signed.cast("string")
