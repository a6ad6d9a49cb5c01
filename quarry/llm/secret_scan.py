"""Secrets in texts, also inside of layers of encoding.

Every text starts a worklist of layers. A layer is scanned, then unwrapped: URL and Unicode escapes, base64 and
compressed data each give new layers, until nothing new appears. Each layer knows which part of the original
text its characters come from, so that a secret three layers deep still points to where it stands.
"""

from __future__ import annotations

import base64
import bz2
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<kind: string, start: long, end: long, layers: string>>"

# A name that announces a secret, a sign and the value.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_ESCAPE = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<pair>\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2})"
    r"|\\(?:u(?P<u>[0-9A-Fa-f]{4})|U(?P<U>[0-9A-Fa-f]{8})|x(?P<x>[0-9A-Fa-f]{2}))|&#(?:(?P<dec>[0-9]{1,7})|[xX](?P<hex>[0-9A-Fa-f]{1,6}));")

PIECE, OVERLAP = 1 << 22, 1 << 12  # bytes unpacked at a time, and how many of them the next piece repeats


class _Inflated(io.RawIOBase):
    """Unpacked zlib or gzip data of a stream."""

    def __init__(self, source: io.BufferedIOBase):
        self.source, self.held, self.unpacker = source, b"", zlib.decompressobj(47)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.unpacker.eof and (held := self.held or self.source.read(1 << 16)):
            piece = self.unpacker.decompress(held, len(buffer))
            self.held = self.unpacker.unconsumed_tail
            if piece:
                buffer[: len(piece)] = piece
                return len(piece)
        return 0


# First bytes of compressed data, and what opens it.
_PACKED: dict[bytes, tuple[str, Callable]] = {
    b"\x1f\x8b": ("gzip", _Inflated), b"BZh": ("bzip2", bz2.open), b"\xfd7zXZ\x00": ("xz", lzma.open),
    b"\x28\xb5\x2f\xfd": ("zstd", lambda source: zstandard.ZstdDecompressor().stream_reader(source)),
    **{bytes([0x78, level]): ("zlib", _Inflated) for level in (0x01, 0x5E, 0x9C, 0xDA)}}


@dataclass
class Layer:
    """A text, and for each of its characters where it begins and ends in the original one."""

    text: str
    begins: Sequence[int]
    ends: Sequence[int]
    path: tuple[str, ...] = ()


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands in a text as it is."""
    low = text.lower()
    if any(hint in low for hint in _ASSIGN_HINTS):
        for match in _ASSIGN.finditer(text):
            if len(match[1]) >= 8:
                yield "assign", match.start(), match.end()
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            yield "access", match.start(), match.end()
    for match in _HEX.finditer(text):
        yield "hex", match.start(), match.end()


def _plain(match: re.Match) -> tuple[str, int]:
    """Characters that an escape stands for (itself if it stands for none), and its signs per byte."""
    try:
        if match["url"]:
            return bytes.fromhex(match["url"].replace("%", "")).decode(), 3
        if match["pair"]:
            return match["pair"].encode().decode("unicode_escape").encode("utf-16", "surrogatepass").decode("utf-16"), 0
        code = int(match["dec"]) if match["dec"] else int(match["u"] or match["U"] or match["x"] or match["hex"], 16)
        return match[0] if 0xD800 <= code < 0xE000 else chr(code), 0
    except (ValueError, OverflowError):
        return match[0], 0


def _unescape(layer: Layer) -> Iterator[Layer]:
    """The layer with all its URL and Unicode escapes replaced once."""
    if not ("%" in layer.text or "\\" in layer.text or "&#" in layer.text):
        return
    parts, begins, ends, done = [], [], [], 0
    for match in _ESCAPE.finditer(layer.text):
        plain, width = _plain(match)
        if plain == match[0]:
            continue
        at, stop = match.span()
        parts += layer.text[done:at], plain
        begins += layer.begins[done:at]
        ends += layer.ends[done:at]
        for letter in plain:
            size = width * len(letter.encode()) or stop - at
            begins.append(layer.begins[at])
            ends.append(layer.ends[at + size - 1])
            at += size if width else 0
        done = stop
    if done:
        yield Layer("".join([*parts, layer.text[done:]]), [*begins, *layer.begins[done:]], [*ends, *layer.ends[done:]],
                    (*layer.path, "escape"))


def _unpack(data: bytes, begin: int, end: int, path: tuple[str, ...]) -> Iterator[Layer]:
    """Texts in compressed data, piece by piece; each of their characters stands for the whole of it."""
    stream, heads = io.BufferedReader(io.BytesIO(data)), set()
    try:
        while opener := next((found for sign, found in _PACKED.items() if stream.peek(8).startswith(sign)), None):
            if stream.peek(8) in heads:  # data that unpacks to itself
                return
            heads.add(stream.peek(8))
            path = (*path, opener[0])
            stream = io.BufferedReader(opener[1](stream))
        kept = b""
        while heads and (piece := stream.read(PIECE)):
            text = (kept + piece).decode(errors="ignore")
            yield Layer(text, [begin] * len(text), [end] * len(text), path)
            kept = piece[-OVERLAP:]
    except (zlib.error, OSError, lzma.LZMAError, EOFError, zstandard.ZstdError):
        return  # it only looked like compressed data, or breaks off


def _decode(layer: Layer) -> Iterator[Layer]:
    """Layers in the base64 words and the escaped bytes of a layer."""
    for match in _TOKEN.finditer(layer.text):
        at, token = match.start(), match[0].rstrip("=").replace("-", "+").replace("_", "/")
        token = token[: len(token) - (len(token) % 4 == 1)]
        data = base64.b64decode(token + "=" * (-len(token) % 4))
        yield from _unpack(data, layer.begins[at], layer.ends[match.end() - 1], (*layer.path, "base64"))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            continue
        # A byte takes the signs that hold its eight bits, at six bits a sign.
        first = [0, *accumulate(len(letter.encode()) for letter in text)] if len(text) < len(data) else range(len(data) + 1)
        yield Layer(text, [layer.begins[at + 8 * i // 6] for i in first[:-1]],
                    [layer.ends[at + (8 * i - 1) // 6] for i in first[1:]], (*layer.path, "base64"))
    if "%" in layer.text:
        for match in _ESCAPE.finditer(layer.text):
            if match["url"]:
                yield from _unpack(bytes.fromhex(match["url"].replace("%", "")), layer.begins[match.start()],
                                   layer.ends[match.end() - 1], (*layer.path, "escape"))


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and layers (outermost first, joined by ``>``) of all secrets in a text, in order."""
    found: dict[tuple[str, int, int], str] = {}
    waiting = [iter([Layer(text, range(len(text)), range(1, len(text) + 1))])]
    seen = set()
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
            continue
        mark = (layer.text, layer.begins[0], layer.ends[-1]) if layer.text else None
        if mark is None or mark in seen:
            continue
        seen.add(mark)
        for kind, start, end in scan(layer.text):
            found.setdefault((kind, layer.begins[start], layer.ends[end - 1]), ">".join(layer.path))
        waiting.append(chain(_unescape(layer), _decode(layer)))
    return sorted(((*span, path) for span, path in found.items()), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Secrets of every text: ``doc_id, findings`` with kind, start and end (exclusive) in characters, and layers.

    Kinds are ``assign`` (a name such as ``password`` with a value of 8 characters or more), ``access`` (an access
    key id of 16 or more) and ``hex`` (32 or more lower-case hex digits). ``layers`` is empty for what stands in the
    text itself; ``base64>gzip`` means that the encoded data must be decoded, then unpacked. Findings come by
    start, then kind, then end. One found in compressed data spans all of that data.

    Each row is judged alone, so repeated rows and ids, null ids and empty tables are all fine. Null and empty
    texts have no findings. Whole texts are scanned; large compressed data is unpacked in pieces of 4 MB that overlap
    by 4 KB. A base64 word that goes on in the next line counts as two. Other columns are not used.
    """
    ship_package(df.sparkSession)
    kind = df.schema[doc_id].dataType.simpleString()
    names = ["kind", "start", "end", "layers"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.string()]))))
        for batch in batches:
            found = [[dict(zip(names, row)) for row in find_secrets(text.as_py() or "")] for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, shape)], names=["doc_id", "findings"])

    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, findings {FINDINGS}")
