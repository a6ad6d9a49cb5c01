"""All passwords, tokens and keys here are made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard

from quarry.llm.queries import document_secrets
from quarry.llm.secret_scan import KINDS, find_secrets, scan_secrets
from quarry.sources.tables import read_table
from tests.llm.texts import SCHEMA

SECRET = "password = 'Zq8-not-real'"
FOUND = "password = 'Zq8-not-real"


def plain(text):
    """Findings of the text itself, by the patterns as they are stated."""
    assign = r"([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    rules = [("assign", assign + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    return {(kind, *m.span()) for kind, rule, group, least in rules for m in re.finditer(rule, text) if len(m[group]) >= least}


@pytest.mark.parametrize("seed", range(40))
def test_plain_secrets_equal_the_stated_patterns(seed):
    rng = random.Random(seed)
    parts = ["password", "PassWd", "secret", "ſecret", "toKen", "api_key", "APIKEY", "token=", '"', "'", " ", "  ", ":", "=", "é", "\n", "short", "longvalue9",
             "AKIA", "AKIAABCDEF", "ZZTOP12345", "0123456789abcdef", "deadbeef", "日本", "x"]
    text = "".join(rng.choices(parts, k=400))
    assert {row[:3] for row in find_secrets(text) if not row[3]} == plain(text)


def packed(pack):
    return lambda text: base64.b64encode(pack(text.encode())).decode()


WRAPS = {
    "url": lambda text: quote(text, safe=""), "twice": lambda text: quote(quote(text, safe=""), safe=""),
    "unicode": lambda text: "".join(f"\\u{ord(c):04x}" for c in text), "entities": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "base64": packed(bytes), "gzip": packed(gzip.compress), "zlib": packed(zlib.compress), "bzip2": packed(bz2.compress), "xz": packed(lzma.compress),
    "zstd": packed(zstandard.compress), "gzip in zlib": packed(lambda data: zlib.compress(gzip.compress(data))),
    "bytes": lambda text: "".join(f"%{byte:02X}" for byte in gzip.compress(text.encode())),
}


@pytest.mark.parametrize("outer", ["url", "unicode", "base64", "gzip", None])
@pytest.mark.parametrize("inner", WRAPS)
def test_wrapped_secret_points_into_the_original(inner, outer):
    wrapped = WRAPS[inner](f"né {SECRET} 日")
    if outer:
        wrapped = WRAPS[outer](f"see {wrapped} there")
    text = f"bééfore {wrapped} after"
    kind, start, end, layers = next(row for row in find_secrets(text) if row[3])
    assert kind == "assign" and layers and 8 <= start < end <= 8 + len(wrapped)


def test_spans_are_exact_where_characters_can_be_told():
    text = "ü " + quote(f"é {SECRET}", safe="") + " end"
    kind, start, end, layers = find_secrets(text)[0]
    assert (kind, layers, text[start:end]) == ("assign", "escape", quote(FOUND, safe=""))
    coded = base64.b64encode(("é; " + SECRET).encode()).decode()  # the secret begins at byte 4
    _, start, end, _ = find_secrets("ü " + coded)[0]
    assert (start, end) == (2 + 4 * 8 // 6, 2 + ((4 + len(FOUND)) * 8 - 1) // 6 + 1)


def test_long_compressed_data_is_searched_to_its_end():
    text = packed(gzip.compress)("lorem " * 2_000_000 + SECRET)
    assert find_secrets(text) == [("assign", 0, len(text), "base64>gzip")]


def test_odd_rows(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
    broken = base64.b64encode(gzip.compress(SECRET.encode())[:20]).decode()  # broken off on purpose
    rows = [(None, SECRET, "x"), (1, None, "x"), (1, "", "x"), (2, SECRET, "x"), (2, SECRET, "x"), (3, broken + " %zz %41 \\ud800 &#9999999;", "x")]
    found = scan_secrets(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as findings"))
    one = [("assign", 0, len(FOUND), "")]
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.findings]) for r in found.collect()) == [(0, one), (1, []), (1, []), (2, one), (2, one), (3, [])]


def test_digest_of_every_document(spark, small):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}
    found = document_secrets(spark, small).collect()
    assert {r.doc_id for r in found} == set(texts) and any(r.n_assign for r in found)
    for r in found:
        spans = sorted(plain(texts[r.doc_id]), key=lambda x: (x[1], KINDS.index(x[0])))
        line = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(x[0] == kind for x in spans) for kind in KINDS]
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest() and set(line.split(",")) <= {*r.spans.split(","), ""}
