"""Secrets in texts, also where they hide under layers of encoding.

A worklist holds the layers of a text that are still to be read. Each one is
searched for secrets, then unwrapped in every way that fits: percent signs,
escapes, base64, compressed data and characters of two bytes. What comes out is a
new layer, until nothing new appears. Secrets and codes are plain ASCII, so decoded
bytes are kept as one character each, whatever they mean. Every layer knows which characters of the
original text each of its own characters stems from, so a secret found deep down
is reported as a span of the original text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import text_function

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
_NAMES = ("passw", "secret", "token", "api")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
#: Each match holds codes of one length only.
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|(?:\\U00(?:0[0-9A-Fa-f]|10)[0-9A-Fa-f]{4})+")
#: Escapes of a single letter, which stand among the others where bytes are written out.
ANY_ESCAPE = re.compile(ESCAPE.pattern + r"""|(?:\\[abfnrtv\\'"])+""")
#: ASCII characters of two bytes each.
WIDE = re.compile(r"(?:[\x01-\x7f]\0){8,}")
#: No secret is shorter than 16 characters, which take 22 in base64. Lines that are too short for
#: that can only end a wrapped run, with all their padding.
_LINE = r"[A-Za-z0-9+/_-]{22,}"
BASE64 = re.compile(rf"{_LINE}(?:\r?\n[\x20\t]*{_LINE})*(?:\r?\n[\x20\t]*(?:[A-Za-z0-9+/_-]{{4}}){{0,5}}"
                    r"(?:[A-Za-z0-9+/_-]{4}|[A-Za-z0-9+/_-]{3}=|[A-Za-z0-9+/_-]{2}==)(?![A-Za-z0-9+/_=-]))?={0,2}")
_STANDARD = str.maketrans("-_", "+/", " \t\r\n=")
#: How gzip and zlib data begin.
PACKED = re.compile("\x1f\x8b\x08|x[\x01^\x9c\xda]")
#: Bytes, as characters, that may hold a secret or a further layer.
READABLE = re.compile(r"(?:[\t\n\r\x20-\x7e]\0?){16}")
_UTF8 = "(?:[\\0\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})"
STRETCH = re.compile(_UTF8 + "{16,}")
_LINE_TEXT = re.compile("[\x80-\xbf]{0,3}" + _UTF8 + "*")

#: Unpacked data is read in pieces of so many bytes, each beginning with the end of the one before it.
PIECE, OVERLAP = 1 << 22, 1 << 12
#: Packed bytes unpacked at a time, and those in which data must follow a header.
_STEP, _HEADER = 1 << 16, 1 << 12

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """Secrets in plain sight as (place in KINDS, start, end)."""
    found = [(2, *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    low = text.lower()
    if any(x in low for x in _NAMES):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return found


def _from_percent(piece: str) -> str:
    return bytes.fromhex(piece.replace("%", "")).decode("latin-1")


def _from_escapes(piece: str) -> str:
    return piece.encode("ascii").decode("unicode_escape")


def _from_wide(piece: str) -> str:
    return piece[::2]


def _inflated(data: memoryview) -> Iterator[tuple[bytes, int, bool]]:
    """What packed data unpacks to, bit by bit, with the bytes read so far and whether they were the last."""
    unpacker, read, empty = zlib.decompressobj(zlib.MAX_WBITS | 32), 0, True
    while read < len(data) and not unpacker.eof:
        step = data[read:read + (_HEADER if empty else _STEP)]
        read += len(step)
        while True:
            out = unpacker.decompress(step, PIECE)
            step = unpacker.unconsumed_tail
            empty = empty and not out
            yield out, read - len(unpacker.unused_data), unpacker.eof
            if unpacker.eof or not step and len(out) < PIECE:
                break
        if empty:
            return


def _unpacked(text: str) -> Iterator[tuple[str, int, int]]:
    """What gzip and zlib data anywhere in a text of bytes unpack to, in pieces, with start and end of the data.

    Packed data that is itself inside packed data is read as far as one piece holds it.
    """
    data, at = memoryview(text.encode("latin-1", "replace")), 0
    while m := PACKED.search(text, at):
        start = m.start()
        end, complete, filled = start, False, False
        try:
            for out, read, complete in _inflated(data[start:]):
                end, filled = start + read, filled or bool(out)
        except zlib.error:
            filled = complete = False
        at = end if complete else start + 1
        if filled:
            piece = bytearray()
            for out, _, last in _inflated(data[start:end]):
                piece += out
                if len(piece) >= PIECE:
                    yield piece.decode("latin-1"), start, end
                    del piece[:-OVERLAP]
            yield piece.decode("latin-1"), start, end


def _from_base64(piece: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts of bytes in a run of base64, with start and end in the run for each character.

    Other letters may stand right before the encoded part (``key-``), so the run is
    read from each of its first four characters: one of them is in step with it.
    """
    body = piece.translate(_STANDARD)
    for skip in range(4):
        part = body[skip:len(body) - ((len(body) - skip) % 4 == 1)]
        text = binascii.a2b_base64(part + "=" * (-len(part) % 4)).decode("latin-1")
        packed = next(_unpacked(text), None)
        if not (packed or READABLE.search(text)):
            continue
        starts, ends = _places(piece, text, skip)
        last = piece[piece.rfind("\n") + 1:].translate(_STANDARD)
        if len(last) < min(22, len(body)) and not packed:
            # A word on the next line looks like the end of a wrapped run, but decodes to no text.
            kept = len(text) - len(last) * 3 // 4
            if not _LINE_TEXT.fullmatch(text, kept):
                text, starts, ends = text[:kept], starts[:kept], ends[:kept]
        yield text, starts, ends


def _places(piece: str, text: str, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end in a base64 run for each byte of ``text``, decoded after ``skip`` characters.

    Bytes of readable text stem from all of that text's characters in their line.
    """
    lines = [m.span() for m in re.finditer(r"\S+", piece)]
    sizes = [b - a for a, b in lines]
    at = np.concatenate([np.arange(a, b) for a, b in lines])
    line_start, line_end = (np.repeat(x, sizes) for x in zip(*lines))
    number = np.arange(len(text))
    first, last = skip + number * 4 // 3, skip + (number * 8 + 7) // 6
    starts, ends = at[first], at[last] + 1
    ends[-1] = len(piece)
    for m in STRETCH.finditer(text):
        a, b = m.span()
        starts[a:b] = np.maximum(line_start[first[a:b]], starts[a])
        ends[a:b] = np.minimum(line_end[last[a:b]], ends[b - 1])
    return starts, ends


def _replaced(text: str, origin: np.ndarray, pattern: re.Pattern, decode) -> tuple[str, np.ndarray]:
    """``text`` with every match decoded in place.

    ``origin`` holds, for each character, start and end in the original text. The
    codes in a match are equally long, one for each decoded character.
    """
    parts, spans, done = [], [], 0
    for m in pattern.finditer(text):
        new = decode(m[0])
        a, b = m.span()
        parts += [text[done:a], new]
        step = (b - a) // len(new)
        spans += [origin[:, done:a], np.stack([origin[0, a:b:step], origin[1, a + step - 1:b:step]])]
        done = b
    return "".join([*parts, text[done:]]), np.concatenate([*spans, origin[:, done:]], axis=1)


def _inner_layers(layer: str, origin: np.ndarray | None) -> Iterator[tuple[str, np.ndarray]]:
    """Everything that a layer unwraps to, each with the origin of its characters."""
    has_percent, has_escape = "%" in layer and PERCENT.search(layer), "\\" in layer and ESCAPE.search(layer)
    has_wide = "\0" in layer and WIDE.search(layer)
    inner = [(m.start(), *x) for m in BASE64.finditer(layer) for x in _from_base64(m[0])]
    if not (has_percent or has_escape or has_wide or inner or PACKED.search(layer)):
        return
    if origin is None:
        origin = np.stack([np.arange(len(layer)), np.arange(1, len(layer) + 1)])
    for at, text, starts, ends in inner:
        yield text, np.stack([origin[0, at + starts], origin[1, at + ends - 1]])
    for text, a, b in _unpacked(layer):  # all characters stem from the whole of the packed data
        yield text, np.broadcast_to([[origin[0, a]], [origin[1, b - 1]]], (2, len(text)))
    if has_percent:
        decoded = _replaced(layer, origin, PERCENT, _from_percent)
        yield decoded
        if "+" in layer and PACKED.search(decoded[0]):  # forms write the byte of a space as a plus sign
            yield _replaced(layer.replace("+", " "), origin, PERCENT, _from_percent)
    if has_escape:
        yield _replaced(layer, origin, ANY_ESCAPE, _from_escapes)
    if has_wide:
        yield _replaced(layer, origin, WIDE, _from_wide)


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """All secrets of a text as (kind, start, end, in plain sight), by start and kind."""
    base = set(plain_secrets(text))
    added: set[tuple[int, int, int]] = set()
    seen = {(hash(text), 0, len(text))}
    # Layers are unwrapped one by one, so few of them exist at a time.
    layers = [_inner_layers(text, None)]
    while layers:
        layer, origin = next(layers[-1], (None, None))
        if layer is None:
            layers.pop()
        elif layer and (key := (hash(layer), int(origin[0, 0]), int(origin[1, -1]))) not in seen:
            seen.add(key)
            added.update((k, int(origin[0, a:b].min()), int(origin[1, a:b].max())) for k, a, b in plain_secrets(layer))
            layers.append(_inner_layers(layer, origin))
    found = sorted((a, k, b, True) for k, a, b in base) + [(a, k, b, False) for k, a, b in added - base]
    return [(KINDS[k], a, b, plain) for a, k, b, plain in sorted(found)]


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every stretch of secrets replaced by ``mark``."""
    parts, done = [], 0
    for _, a, b, _ in find(text):
        if a >= done:
            parts += [text[done:a], mark]
        done = max(done, b)
    return "".join([*parts, text[done:]])


_find = text_function(find, "array<struct<kind:string,start:long,end:long,base:boolean>>", pa.list_(_SPAN))
_redact = text_function(redact, "string", pa.string())


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (in code points) of every secret, in text order.

    ``base`` tells secrets in plain sight from those found under an encoding. An
    empty text has none; repeated rows get equal lists.
    """
    return docs.withColumn("secrets", _find(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in the text column; a null text stays null."""
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), _redact(F.col(text))))
