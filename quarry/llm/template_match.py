"""Benchmark decontamination that sees through changed numbers, names and units.

Texts are reduced to templates: words in lower case without outer punctuation, with typed placeholders for
numbers, names and units. Windows of a benchmark item's template are joined with those of the texts by hash.
Then the slots are compared: within one occurrence, each value of the item must have become one and the same
value in the text throughout, as in a question with new parameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import settle
from quarry.llm.tokens import Words, lowered, mix, slices, words
from quarry.session import ship_package

# Units of measure and money, recognised after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters "
    "litre litres s sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks month months "
    "year years mph kmh km/h m/s percent % $ usd eur gbp dollar dollars euro euros cent cents degrees"
).split()

_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_SIEVE_BITS = 1 << 22
_WINDOWS = "id long, at int, size int, hash long, plain int, slots array<long>"


def _unit_hashes() -> np.ndarray:
    found = words(pa.array([" ".join(UNITS)]))
    return found.hashes()


def _trimmed(found: Words) -> Words:
    """The words without punctuation around them; a word of punctuation alone stays as it is."""
    letter = np.zeros(256, bool)
    letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), ord("%"), ord("$")]] = True
    place = np.flatnonzero(letter[found.data])
    left, right = np.searchsorted(place, found.starts), np.searchsorted(place, found.ends) - 1
    some = right >= left
    starts, ends = found.starts.copy(), found.ends.copy()
    starts[some], ends[some] = place[left[some]], place[right[some]] + 1
    return replace(found, starts=starts, ends=ends)


def _template(column: pa.Array, units: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their hashes, and those hashes with placeholders for numbers, names and units."""
    found = words(column)
    bare = _trimmed(found)
    first = bare.data[bare.starts]
    own = replace(bare, data=lowered(bare.data)).hashes()
    follows = np.zeros(len(own), bool)
    follows[1:] = found.owner[1:] == found.owner[:-1]
    # A capital shows a name only inside a sentence.
    inside = follows.copy()
    inside[1:] &= ~np.isin(found.data[found.ends[:-1] - 1], np.frombuffer(b".!?:;\"", np.uint8))
    start = found.starts
    broken = np.concatenate([[0], np.cumsum(found.data == 10)])
    inside[1:] &= broken[start[1:]] == broken[start[:-1]]
    second = bare.data[np.minimum(bare.starts + 1, bare.ends - 1)]
    number = ((first >= 48) & (first <= 57)) | ((first == 36) & (second >= 48) & (second <= 57))
    name = inside & (first >= 65) & (first <= 90)
    unit = np.zeros(len(own), bool)
    unit[1:] = number[:-1] & follows[1:] & np.isin(own[1:], units)
    return found, own, np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, own)))


def _windows(size: int, fewest_words: int, shortest: int = 1, sieve: np.ndarray | None = None, plain: tuple[int, ...] = ()):
    """Template windows of each text with the values in their slots; with ``sieve``, those that it passes.

    Without ``sieve`` the texts are items, and those without a usable template window get windows of their plain
    words instead, or a single one if they are shorter, but of at least ``shortest`` words. ``plain`` has the lengths of such windows to find in texts.
    """
    units = _unit_hashes()
    passes = lambda key: sieve[(key % np.uint64(_SIEVE_BITS)).astype(np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, own, template = _template(part["text"], units)
                places = found.owner

                def rows(at: np.ndarray, key: np.ndarray, plain_words: int, ends: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
                    owner = places[at]
                    return pa.record_batch([
                        part["id"].take(pa.array(owner)), (at - found.first[owner]).astype(np.int32),
                        found.counts[owner].astype(np.int32), key.view(np.int64), np.full(len(at), plain_words, np.int32),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values)),
                    ], names=["id", "at", "size", "hash", "plain", "slots"])

                at, key = found.windows(template, size)
                slot = template <= _UNIT
                filled = np.concatenate([[0], np.cumsum(slot)])
                good = size - (filled[at + size] - filled[at]) >= fewest_words
                if sieve is not None:
                    good &= passes(key)
                at, key = at[good], key[good]
                values = own[slot].view(np.int64)
                lengths = filled[at + size] - filled[at]
                ends = np.cumsum(lengths)
                index = np.arange(lengths.sum()) + np.repeat(filled[at] - (ends - lengths), lengths)
                yield rows(at, key, 0, ends, values[index])
                lacking = np.ones(len(found.counts), bool)
                lacking[places[at]] = False
                for length in range(shortest, size + 1) if sieve is None else plain:
                    at, key = found.windows(own, length)
                    key = mix(key + np.uint64(length))
                    owner = places[at]
                    good = lacking[owner] & (np.minimum(found.counts[owner], size) == length) if sieve is None else passes(key)
                    # Without slots to compare, one place of a window in a text is enough.
                    _, once = np.unique(np.stack([owner[good], key[good].view(np.int64)]), axis=1, return_index=True)
                    at, key = at[good][once], key[good][once]
                    yield rows(at, key, length, np.zeros(len(at), np.int64), values[:0])

    return run


def _sieve(windows: DataFrame) -> np.ndarray:
    """One flag per remainder of the windows' hashes: half a megabyte, however many windows there are."""
    place = F.pmod("hash", F.lit(_SIEVE_BITS)) + 1
    flags = np.zeros(_SIEVE_BITS, bool)
    for row in (windows.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
                .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little").astype(bool)
        flags[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return flags


def _alignments(shift: Column, size: Column) -> Column:
    """Groups of windows that may belong to one occurrence of an item of ``size`` words.

    ``shift`` is a window's place in the text less its place in the item. It is the same throughout an unedited
    occurrence. Where words were put in or left out it drifts, so shifts that differ by less than half an item
    also share one of two overlapping ranges. The last group holds all windows, for an item with long insertions.
    """
    near = lambda offset: F.floor((shift + offset) / size)
    group = lambda kind, place: F.struct(F.lit(kind).alias("kind"), place.cast("long").alias("place"))
    return F.array(group(0, shift), group(1, near(F.lit(0))), group(2, near(F.floor(size / 2))), group(3, F.lit(0)))


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       item_text: str = "text", item_id: str = "item_id", size: int = 8, fewest_words: int = 5,
                       least_windows: int = 6, least_share: float = 0.5, shortest: int = 3) -> DataFrame:
    """Texts that hold a benchmark item, one row per text and item.

    Returns ``doc_id, item_id, windows`` (distinct windows of the item found), ``share`` (of all its windows),
    ``changed`` (slot values that differ) and ``kind``: ``exact`` or ``reparameterised``. A pair counts if it
    shares ``least_windows`` windows of ``size`` words, or ``least_share`` of a short item's, and if no more than a tenth of the
    item's slot values turned into several values there. Both must hold for one occurrence of the item; the one with the
    most windows, then the fewest changes, is returned. Windows with fewer than ``fewest_words`` real words
    are not used. Items left without a window, such as short questions, sums and lists of names, are found by their
    plain words, so only as they are; an item shorter than ``size`` words counts wherever all its words stand in a row.
    An item of fewer than ``shortest`` words would match texts that merely use them, so it isn't searched; ``unsearchable`` lists such items. Null and empty texts match nothing. Rows that
    repeat an id count as one text. Ids must be integers; rows with a null id are not searched.
    """
    spark: SparkSession = df.sparkSession
    ship_package(spark)
    texts = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null")
    wanted = settle(items.mapInArrow(_windows(size, fewest_words, shortest), _WINDOWS))
    plain = tuple(row.plain for row in wanted.where("plain > 0").select("plain").distinct().collect())
    found = texts.mapInArrow(_windows(size, fewest_words, sieve=_sieve(wanted), plain=plain), _WINDOWS)
    totals = wanted.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("hash").alias("total"))
    pairs = settle(found.select(F.col("id").alias("doc_id"), "hash", F.col("at").alias("there"), F.col("slots").alias("new")).join(
        wanted.select(F.col("id").alias("item_id"), "hash", F.col("at").alias("here"), "size", F.col("slots").alias("old")), "hash")
        .select("doc_id", "item_id", "hash", "size", (F.col("there") - F.col("here")).alias("shift"), "old", "new").distinct())
    tries = pairs.select("*", F.explode(_alignments(F.col("shift"), F.col("size"))).alias("alignment"))
    keys = ["doc_id", "item_id", "alignment"]
    matched = (tries.groupBy(keys).agg(F.countDistinct("hash").alias("windows")).join(totals, "item_id")
               .withColumn("share", F.col("windows") / F.col("total"))
               .where((F.col("windows") >= least_windows) | (F.col("share") >= least_share)))
    slots = (tries.select(*keys, F.explode(F.arrays_zip("old", "new")).alias("slot"))
             .groupBy(*keys, "slot.old").agg(F.countDistinct("slot.new").alias("values"),
                                             F.max((F.col("slot.old") != F.col("slot.new")).cast("int")).alias("changed"))
             .groupBy(keys).agg(F.count("*").alias("slots"), F.sum("changed").alias("changed"),
                                F.count_if(F.col("values") > 1).alias("torn")))
    changed = F.coalesce("changed", F.lit(0))
    return (matched.join(slots, keys, "left").where(F.coalesce("torn", F.lit(0)) * 10 <= F.coalesce("slots", F.lit(0)))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("windows", (-changed).alias("same"), "share")).alias("best"))
            .select("doc_id", "item_id", "best.windows", "best.share", (-F.col("best.same")).alias("changed"),
                    F.when(F.col("best.same") < 0, "reparameterised").otherwise("exact").alias("kind")))


def unsearchable(benchmark: DataFrame, item_text: str = "text", item_id: str = "item_id", shortest: int = 3) -> DataFrame:
    """Ids of the items that ``find_contamination`` can't search, as they have fewer than ``shortest`` words."""
    words = F.coalesce(F.regexp_count(item_text, F.lit(r"[^ \t-\r]+")), F.lit(0))
    return benchmark.where(words < shortest).select(item_id)
