"""Words that keep company: phrases that occur more often together than their parts do apart.

Phrases are counted as stripes. Each beginning of a phrase keys a counter of the words that follow it. A task adds
up the stripes of its texts first, and stripes of one beginning are then merged element by element. A stripe's
entries are the counts of the longer phrases, and the largest of them tells whether the beginning mostly occurs
inside one of these. Phrases grow word by word: one can only be frequent if both its beginning and its end
without the outermost word are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import settle
from quarry.llm.tokens import Words, lowered, mix, slices, spans, text_bytes
from quarry.session import ship_package

# What a byte does: 0 is part of a word, 1 parts words, 2 parts pieces that no phrase crosses.
_ROLE = np.zeros(256, np.uint8)
_ROLE[[9, 32]] = 1
_ROLE[[*b".,;:!?", *range(10, 14)]] = 2

TURN = 13  # bits by which a phrase's key is turned for each further word
BUNDLES = 1 << 12  # stripes travel in as many bundles, each merged by one task
COMMON = 10_000  # a beginning with more than this part of all words is common; there can't be more than that many
PARTS = 64  # a common beginning's stripe is parted over as many bundles
ROWS = 750_000  # counts that a task gathers before it passes them on
SIEVE_BITS = 1 << 26  # size of the sieve of frequent phrases that tasks receive (8 MB at any input size)


def _keyed_words(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a batch's pieces, the row of each word, and a key of each word and its language."""
    data, bounds = text_bytes(part["text"])
    data = lowered(data)
    role = _ROLE[data]
    found = spans(data, bounds, role == 0)
    row = found.owner
    piece = np.cumsum(role == 2)[found.starts] + row
    fresh = np.ones(len(row), bool)
    fresh[1:] = piece[1:] != piece[:-1]
    languages = part["lang"].dictionary_encode()
    salt = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "big") for name in languages.dictionary.to_pylist()], np.uint64)
    key = mix(found.hashes() + salt[languages.indices.to_numpy()][row])
    return Words(data, found.starts, found.ends, np.append(np.flatnonzero(fresh), len(row))), row, key


def _phrase_keys(key: np.ndarray, size: int) -> np.ndarray:
    """Key of the ``size`` words that begin at each word, whatever parts them."""
    total = np.zeros(max(len(key) - size + 1, 0), np.uint64)
    for step in range(size):
        total = (total << np.uint64(TURN) | total >> np.uint64(64 - TURN)) ^ key[step : step + len(total)]
    return total


def _added(parts: list[pa.Table], by: str | list[str]) -> pa.Table:
    """Counts summed per key; other columns keep their first value."""
    table = pa.concat_tables(parts)
    rest = [(name, "sum" if name == "count" else "first") for name in table.column_names if name not in by]
    return table.group_by(by, use_threads=False).aggregate(rest).rename_columns([*by, *[name for name, _ in rest]])


def _gathered(batches: Iterator[pa.RecordBatch], count: Callable[[pa.RecordBatch], pa.Table], by: list[str]) -> Iterator[pa.Table]:
    """Counts of many slices of text, added up."""
    parts: list[pa.Table] = []
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            parts.append(_added([count(part)], by))
            if sum(map(len, parts)) >= ROWS:
                parts = [_added(parts, by)]
                if len(parts[0]) >= ROWS // 2:
                    yield parts.pop()
    if parts:
        yield _added(parts, by)


def _spell(found: Words, at: np.ndarray) -> pa.Array:
    """The given words as texts."""
    sizes = found.ends[at] - found.starts[at]
    ends = np.cumsum(sizes)
    place = np.repeat(found.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(found.data[place]))).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's words with their counts."""

    def count(part: pa.RecordBatch) -> pa.Table:
        found, row, key = _keyed_words(part)
        _, first, number = np.unique(key, return_index=True, return_counts=True)
        return pa.table({"key": key[first].view(np.int64), "count": number, "lang": part["lang"].take(pa.array(row[first])), "phrase": _spell(found, first)})

    for table in _gathered(batches, count, ["key"]):
        yield from table.select(["lang", "phrase", "count"]).combine_chunks().to_batches()


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted words with their keys."""
    for batch in batches:
        _, _, key = _keyed_words(pa.record_batch([batch["phrase"], batch["lang"]], names=["text", "lang"]))
        yield batch.append_column("key", pa.array(key.view(np.int64)))


def _count_next(size: int, sieve: np.ndarray, common: np.ndarray):
    """Bundles of stripes of the phrases of ``size`` words that the sieve lets pass at both ends.

    A bundle holds its stripes side by side, each beginning repeated for the words that follow it.
    """

    def frequent(key: np.ndarray) -> np.ndarray:
        place = key & np.uint64(SIEVE_BITS - 1)
        return (sieve[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def count(part: pa.RecordBatch) -> pa.Table:
        found, _, key = _keyed_words(part)
        begin = _phrase_keys(key, size)
        passed, piece = frequent(begin), found.owner
        at = np.flatnonzero(passed[:-1] & passed[1:] & (piece[: max(len(key) - size, 0)] == piece[size:]))
        return pa.table({"prefix": begin[at].view(np.int64), "next": key[at + size].view(np.int64), "count": np.ones(len(at), np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, count, ["prefix", "next"]):
            prefix, after, number = (table[name].to_numpy() for name in ("prefix", "next", "count"))
            part = np.where(np.isin(prefix, common), after % PARTS, 0)
            bundle = (mix(prefix.view(np.uint64) + part.astype(np.uint64)) % np.uint64(BUNDLES)).astype(np.int32)
            order = np.lexsort((prefix, bundle))
            cuts = np.searchsorted(bundle[order], np.arange(BUNDLES + 1))
            held = np.flatnonzero(np.diff(cuts))
            bounds = pa.array(np.append(cuts[held], len(order)), pa.int32())
            stripes = [pa.ListArray.from_arrays(bounds, pa.array(values[order])) for values in (prefix, after, number.astype(np.int32))]
            yield pa.record_batch([pa.array(held, pa.int32()), *stripes], names=["bundle", "prefix", "next", "count"])

    return run


def _sieve(phrases: DataFrame) -> np.ndarray:
    """A bit per frequent phrase, at the place that its key names. Others may share a place, which costs only time."""
    place = F.col("key").bitwiseAND(SIEVE_BITS - 1)
    words = (phrases.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    sieve = np.zeros(SIEVE_BITS // 64, np.uint64)
    sieve[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return sieve


def frequent_phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words found ``least`` times or more (``lang, phrase, size, count``), and words per language.

    See ``collocations`` for what counts as a word and as a phrase.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.col(text).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang")).where("text is not null")
    words = texts.mapInArrow(_count_words, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    # A language's rare words matter only as their sum.
    known = F.when(F.col("count") >= least, F.col("phrase")).alias("phrase")
    kept = settle(words.groupBy("lang", known).agg(F.sum("count").alias("count")))
    totals = kept.groupBy("lang").agg(F.sum("count").alias("n"))
    every = totals.agg(F.sum("n")).first()[0] or 0
    levels = [settle(kept.where("phrase is not null").mapInArrow(_with_keys, "lang string, phrase string, count long, key long"))]
    single = levels[0].select(F.col("key").alias("next"), F.col("phrase").alias("word"))
    for size in range(1, longest):
        before = levels[-1].select(F.col("key").alias("prefix"), "lang", "phrase")
        common = levels[-1].where(F.col("count") > every / COMMON).select("key").toArrow()["key"].to_numpy()
        merged = (texts.mapInArrow(_count_next(size, _sieve(levels[-1]), common), "bundle int, prefix array<long>, next array<long>, count array<int>")
                  .repartition("bundle").select("bundle", F.inline(F.arrays_zip("prefix", "next", "count")))
                  .groupBy("bundle", "prefix", "next").agg(F.sum("count").alias("count")).where(F.col("count") >= least))
        turned = F.shiftleft("prefix", TURN).bitwiseOR(F.shiftrightunsigned("prefix", 64 - TURN)).bitwiseXOR(F.col("next"))
        levels.append(settle(merged.join(before, "prefix").join(single, "next").select(
            "lang", turned.alias("key"), F.concat_ws(" ", "phrase", "word").alias("phrase"), "count")))
    found = levels[0].select("lang", "phrase", F.lit(1).alias("size"), "count")
    for size, level in enumerate(levels[1:], 2):
        found = found.unionByName(level.select("lang", "phrase", F.lit(size).alias("size"), "count"))
    return found, totals


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4, covered: int = 80,
                 top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), parted at line breaks and ``.,;:!?`` into pieces, and those at blanks and tabs into words.
    A phrase has 2 to ``longest`` words of one piece and occurs ``a`` >= ``least`` times in its language (null: ``und``).
    Cut in two, its parts occur ``l`` and ``r`` times in all; ``score`` is 2,000,000 a / (l + r), rounded down, at the
    cut where that is lowest (the first of equal ones). A phrase is left out if a longer one that holds it
    reaches ``covered`` percent of its count. ``n`` counts the language's words. The first ``top`` phrases remain,
    by score, count (both falling), then phrase in byte order.

    Repeated rows count as often as they occur. Null and empty texts have no words; without frequent phrases the
    result is empty. Other columns are not used. Long texts are counted whole.
    """
    found, totals = frequent_phrases(df, text, lang, least, longest)
    head = lambda size: F.expr(f"substring_index(phrase, ' ', {size})")
    # A phrase that covers another one by two words more has one between them that covers it as well.
    wider = found.where("size > 1").select("lang", F.explode(F.array(head("size - 1"), head("1 - size"))).alias("phrase"), "count")
    hidden = wider.groupBy("lang", "phrase").agg(F.max("count").alias("wider"))
    apart = (found.where("size > 1").join(hidden, ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("wider") < covered * F.col("count"), F.lit(True))))
    cuts = apart.select("lang", "phrase", F.col("count").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", head("cut").alias("first"), head("cut - size").alias("rest"))
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (l + r)").alias("score")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("low"))
              .select("lang", "phrase", "a", "low.l", "low.r", "low.score"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    best = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
