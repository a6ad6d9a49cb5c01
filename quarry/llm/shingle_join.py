"""Near-duplicate texts: an exact Jaccard self-join over word shingles, cut along the shingle order.

Every shingle has a place in one global order, which is cut into fragments. The overlap of two texts is
counted fragment by fragment and summed per pair, so long texts and frequent partners spread over many
tasks. Three exact rules keep the pairs few:

* Texts with equal shingle sets are one class, and one of them stands for it.
* A similar partner shares most shingles of a text, also among its first ones. A text whose first
  shingles are mostly its own has no partner and leaves early.
* In a list of texts that share a rare shingle, each is compared with the first one. Only texts that are
  still in different components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shared_keys import ASKED, ask, find_shared
from quarry.llm.staging import settle
from quarry.llm.tokens import mix, slices, words
from quarry.session import ship_package

FRAGMENTS = 8


def _shingles(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin.

    A text of fewer words has all of them as its only shingle.
    """
    found = words(part["text"], lower=True)
    hashes = found.hashes()
    at, key = found.windows(hashes, size)
    owner = found.owner[at]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        place = np.arange(len(hashes)) - found.first[found.owner]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + place.astype(np.uint64)))])
        key = np.concatenate([key, mix(sums[found.first[short + 1]] - sums[found.first[short]])])
        owner = np.concatenate([owner, short])
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[fresh], np.searchsorted(owner[fresh], np.arange(part.num_rows + 1))


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first ``lengths`` values from each start, one run after the other."""
    ends = np.cumsum(lengths)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    return values[index].view(np.int64)


def _digest(key: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit digest of each text's set of shingles."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(key ^ np.uint64(salt)))])
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _profiles(size: int):
    """Set size and a 128-bit digest of the set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, first = _shingles(part, size)
                yield pa.record_batch([part["doc_id"], np.diff(first), _digest(key, first, 1), _digest(key, first, 2)],
                                      names=["doc_id", "n", "digest", "check"])

    return run


def _least(count, similarity: int):
    """Fewest shingles that a set of ``count`` shares with any similar set."""
    return (similarity * count + 99) // 100


def _segments(size: int):
    """One row per text and fragment with the text's shingles in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, first = _shingles(part, size)
                count = np.diff(first)
                piece = (key >> np.uint64(61)).astype(np.int64) + np.repeat(np.arange(len(count)), count) * FRAGMENTS
                starts = np.searchsorted(piece, np.arange(len(count) * FRAGMENTS + 1))
                lengths = np.diff(starts)
                full = np.flatnonzero(lengths)
                text = full // FRAGMENTS
                yield pa.record_batch([part["doc_id"].take(pa.array(text)), pa.array(count[text]),
                                       pa.array((full % FRAGMENTS).astype(np.int32)),
                                       pa.ListArray.from_arrays(
                                           pa.array(np.concatenate([[0], np.cumsum(lengths[full])]), pa.int32()),
                                           pa.array(_runs(key, starts[:-1][full], lengths[full])))],
                                      names=["doc_id", "n", "fragment", "shingles"])

    return run


def _ask_probes(size: int, similarity: int):
    """Ask for other sets with a text's first shingles. Equal sets ask as one, under their digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, owners = [], []
            for part in slices(batch, "text"):
                key, first = _shingles(part, size)
                count = np.diff(first)
                lengths = np.minimum(count, count - _least(count, similarity) + np.maximum(1, count // 10))
                probes.append(_runs(key, first[:-1], lengths))
                owners.append(np.repeat(_digest(key, first, 1), lengths))
            if probes:
                yield ask(np.concatenate(probes), np.concatenate(owners))

    return run


def _may_reach(a: str, b: str, similarity: int) -> Column:
    """Whether two sets can be similar if the shingle at hand is the first that they share."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + similarity) * rest >= similarity * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def similar_pairs(pairs: DataFrame, segments: DataFrame, similarity: int) -> DataFrame:
    """Those ``a, b`` pairs whose sets reach the similarity, by summing the overlaps of all fragments."""
    left = segments.select(F.col("doc_id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("shingles").alias("in_a"))
    right = segments.select(F.col("doc_id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("shingles").alias("in_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("in_a", "in_b")).alias("common"))
               .groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common")))
    return overlap.where(100 * F.col("common") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _rare_first(segments: DataFrame, similarity: int) -> DataFrame:
    """The shared shingles among the first of each text, rare ones first: ``key, doc_id, n, place``.

    Similar texts share at least one of them. Places count from 0 and include shingles of no other text.
    """
    held = segments.select("doc_id", "n", F.explode("shingles").alias("key"))
    often = held.groupBy("key").count().where("count > 1")
    own = Window.partitionBy("doc_id")
    return (held.join(often, "key")
            .select("key", "doc_id", "n", F.count("*").over(own).alias("shared"),
                    F.row_number().over(own.orderBy("count", "key")).alias("rank"))
            .withColumn("place", F.col("n") - F.col("shared") + F.col("rank") - 1)
            .where((100 * F.col("shared") >= similarity * F.col("n"))
                   & (100 * F.col("place") <= (100 - similarity) * F.col("n")))
            .select("key", "doc_id", "n", "place"))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.doc_id", f"{b}.doc_id").alias("a"), F.greatest(f"{a}.doc_id", f"{b}.doc_id").alias("b")]


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5,
                    similarity: int = 80) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, n_shingles, component_id`` for every row.

    Texts are compared as sets of ``size``-word shingles with A-Z in lower case; a shorter text is one
    shingle. Two texts are linked if their Jaccard similarity is at least ``similarity`` percent, and
    ``component_id`` is the smallest id that links lead to. Null and empty texts, and rows with a null
    id, have no links and stand for themselves. Rows that repeat an id are one node. ``doc_id`` must be
    an integer column. Other columns are not used.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = settle(texts.mapInArrow(_profiles(size), "doc_id long, n long, digest long, check long"))
    named = profiles.where("n > 0 and doc_id is not null")
    classes = named.groupBy("n", "digest", "check").agg(F.min("doc_id").alias("first"))
    members = settle(named.join(classes, ["n", "digest", "check"]).select("doc_id", "first"))
    # At least this many of a class's first shingles are in other classes if it has any similar partner.
    # Reading the texts again costs less than storing their first shingles.
    asked = texts.where("doc_id is not null").mapInArrow(_ask_probes(size, similarity), ASKED)
    hits = find_shared(asked, classes=True).groupBy(F.col("doc_id").alias("digest")).count()
    least = F.least(F.greatest(F.lit(1), F.floor(F.col("n") / 10)), F.col("n"))
    close = (classes.join(hits, "digest").where(F.col("count") >= least)
             .select(F.col("first").alias("doc_id")).distinct())
    segments = settle(texts.join(close, "doc_id").mapInArrow(
        _segments(size), "doc_id long, n long, fragment int, shingles array<long>"))
    lists = settle(_rare_first(segments, similarity))

    heads_of_lists = lists.groupBy("key").agg(F.min(F.struct("doc_id", "n", "place")).alias("x"))
    to_first = (lists.alias("y").join(heads_of_lists, "key")
                .where((F.col("x.doc_id") != F.col("y.doc_id")) & _may_reach("x", "y", similarity))
                .select(*_ordered("x", "y")).distinct())
    links = settle(similar_pairs(to_first, segments, similarity))
    found = connected_components(links.unionAll(members.select(F.col("doc_id"), F.col("first"))))

    parted = lists.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    sizes = parted.groupBy("key", "component").count()
    mixed = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                     F.count("*").alias("parts")).where("parts > 1")
    open_lists = settle(parted.join(mixed, "key"))
    aside = open_lists.where("component <> main")
    across = (aside.alias("x").join(open_lists.alias("y"), F.col("x.key") == F.col("y.key"))
              .where((F.col("x.component") != F.col("y.component")) & _may_reach("x", "y", similarity))
              .select(*_ordered("x", "y")).distinct())
    links = similar_pairs(across, segments, similarity).unionAll(
        found.select(F.col("id").alias("a"), F.col("component").alias("b")))
    final = connected_components(links).withColumnRenamed("id", "doc_id")
    return profiles.join(final, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
