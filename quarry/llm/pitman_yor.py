"""A hierarchical Pitman-Yor language model, learned and applied in word buckets.

The model is a tree of restaurants. A leaf belongs to a context made from the word before: its ending and
some bits of its hash. Contexts with the same ending share a parent, and all parents share the root, whose
base is uniform. Customers are word tokens; every table that they open sends one customer to the parent.
The number of contexts grows with the square root of the number of texts.

Learning sums tokens to counts of (word, context) and stores them, one row per bucket of words. A Gibbs sweep
seats the customers of every word anew, given the tables of the sweep before: those of the word itself from
its bucket, and those of each restaurant summed over all buckets. The draws follow from the counts, so a bucket
repeats its sweeps instead of storing them. Predictions are averaged over the last sweeps.

Scoring sends each bucket its tokens behind its counts, so a task holds one bucket's counts and reads the
tokens one slice of texts at a time. Buckets with frequent words are copied, and their tokens dealt to the copies.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import settle
from quarry.llm.tokens import mix, slices, words
from quarry.session import ship_package

_END = np.uint64(0xE1D0F7E87)
_CHILDREN = 1 << 6  # contexts that share a parent
_SLICE = 1 << 20  # bytes of text whose tokens are sorted at a time


@dataclass(frozen=True)
class Settings:
    """Discount and strength of leaves, parents and root, and the sweeps before and during averaging."""

    discounts: tuple[float, float, float] = (0.8, 0.7, 0.6)
    strengths: tuple[float, float, float] = (50.0, 20.0, 5.0)
    burn_in: int = 2
    samples: int = 2


@dataclass(frozen=True)
class _Shape:
    """Numbers of contexts and of buckets of words; they follow from the number of texts alone."""

    contexts: int
    buckets: int

    @classmethod
    def of(cls, texts: int) -> _Shape:
        return cls(1 << max(12, int(np.ceil(np.log2(16 * max(texts, 1) ** 0.5)))), max(8, int(texts ** (2 / 3) / 64)))

    @property
    def parents(self) -> int:
        return self.contexts // _CHILDREN


def _planes(values: np.ndarray, kind: type) -> bytes:
    """The numbers' first bytes, then their second bytes and so on; equal high bytes compress to nothing."""
    held = np.ascontiguousarray(values, dtype=kind)
    return held.view(np.uint8).reshape(len(held), held.itemsize).T.tobytes()


def _numbers(batch: pa.RecordBatch, name: str, at: int, kind: type) -> np.ndarray:
    data = np.frombuffer(batch[name][at].as_buffer(), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(data.reshape(width, len(data) // width).T).view(kind).reshape(-1)


@dataclass
class _Entries:
    """Entries sorted by word: each word's hash and number of entries, and each entry's context and value.

    The value is a count while learning, and the row of the text while scoring.
    """

    words: np.ndarray
    sizes: np.ndarray
    contexts: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, at: int) -> _Entries:
        return cls(np.cumsum(_numbers(batch, "words", at, np.uint64), dtype=np.uint64), _numbers(batch, "sizes", at, np.uint32),
                   _numbers(batch, "contexts", at, np.uint32).astype(np.int64), _numbers(batch, "values", at, np.uint64).astype(np.int64))

    def packed(self) -> dict[str, bytes]:
        return {"words": _planes(np.diff(self.words, prepend=np.uint64(0)), np.uint64), "sizes": _planes(self.sizes, np.uint32),
                "contexts": _planes(self.contexts, np.uint32), "values": _planes(self.values, np.uint64)}

    def dealt(self, buckets: int) -> Iterator[tuple[int, _Entries]]:
        """The entries of every bucket that has some."""
        bucket = ((self.words >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
        place = np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])
        for begin, end in zip(first, [*first[1:], len(bucket)]):
            at = slice(place[begin], place[end])
            yield int(bucket[begin]), _Entries(self.words[begin:end], self.sizes[begin:end], self.contexts[at], self.values[at])


def _summed(parts: list[_Entries], contexts: int) -> _Entries:
    """One entry per word and context, with the sum of the values."""
    kinds = np.unique(np.concatenate([part.words for part in parts]))
    code = np.concatenate([np.repeat(np.searchsorted(kinds, part.words), part.sizes) * contexts + part.contexts for part in parts])
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.diff(code, prepend=-1))
    word, context = np.divmod(code[first], contexts)
    values = np.add.reduceat(np.concatenate([part.values for part in parts])[order], first)
    return _Entries(kinds, np.bincount(word, minlength=len(kinds)), context, values)


def _tokens(part: pa.RecordBatch, contexts: int) -> tuple[_Entries, np.ndarray]:
    """Every token with its context and row, and the number of tokens of each text, its end included."""
    found = words(part["text"], lower=True)
    hashes, count = found.hashes(), found.counts + 1
    inner = np.ones(len(hashes) + len(count), bool)
    inner[np.cumsum(count) - 1] = False
    token = np.full(len(inner), _END, np.uint64)
    token[inner] = hashes
    ending = np.zeros(len(inner), np.uint64)
    ending[inner] = mix(found.data[found.ends - 1].astype(np.uint64) * np.uint64(256)
                        + found.data[np.maximum(found.ends - 2, found.starts)]) % np.uint64(contexts // _CHILDREN)
    own = ending * np.uint64(_CHILDREN) + (token >> np.uint64(7)) % np.uint64(_CHILDREN)
    before = np.roll(own, 1)  # the first word of a text follows an end
    order = np.argsort(token, kind="stable")
    token = token[order]
    first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    row = np.repeat(np.arange(len(count)), count)
    return _Entries(token[first], np.diff(first, append=len(token)), before[order].astype(np.int64), row[order]), count


_COUNTS = "bucket int, words binary, sizes binary, contexts binary, values binary"
_COUNTS_ARROW = pa.schema([("bucket", pa.int32()), *[(name, pa.binary()) for name in ("words", "sizes", "contexts", "values")]])


def _count(shape: _Shape):
    """Counts of a slice of texts, one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                found, _ = _tokens(part, shape.contexts)
                found.values = np.ones(len(found.values), np.int64)
                rows = [{"bucket": b, **own.packed()} for b, own in _summed([found], shape.contexts).dealt(shape.buckets)]
                yield pa.RecordBatch.from_pylist(rows, schema=_COUNTS_ARROW)

    return run


def _merge(shape: _Shape):
    """Counts of a bucket over all slices, summed whenever as many new entries have come as are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, bucket = [], 0, None
        for batch in batches:
            for at in range(batch.num_rows):
                bucket = batch["bucket"][at].as_py()
                held.append(_Entries.read(batch, at))
                waiting += len(held[-1].values)
                if waiting > max(1 << 21, len(held[0].values)):
                    held, waiting = [_summed(held, shape.contexts)], 0
        if held:
            total = _summed(held, shape.contexts)
            row = {"bucket": bucket, **total.packed(), "tokens": int(total.values.sum())}
            yield pa.RecordBatch.from_pylist([row], schema=_COUNTS_ARROW.append(pa.field("tokens", pa.int64())))

    return run


def _seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after ``customers`` of each dish sat down, a new one drawing ``weight`` against those seated.

    The first twenty sit down one by one, later ones in parties of a twentieth of those seated, during
    which the odds hardly change.
    """
    tables = np.minimum(customers, 1)
    open_ = np.flatnonzero(customers > 1)
    seated = 1
    while len(open_):
        party = np.minimum(max(1, seated // 20), customers[open_] - seated)
        odds = weight[open_] / (seated - discount * tables[open_] + weight[open_])
        tables[open_] += rng.binomial(party, odds)
        seated += max(1, seated // 20)
        open_ = open_[customers[open_] > seated]
    return tables


@dataclass
class _Sums:
    """Tables of every context and every parent and of the root, over all words."""

    contexts: np.ndarray
    parents: np.ndarray
    root: int

    @classmethod
    def split(cls, total: np.ndarray, shape: _Shape) -> _Sums:
        return cls(total[: shape.contexts], total[shape.contexts : -1], int(total[-1]))


class _Bucket:
    """Counts of one bucket's words by context, and their seatings."""

    def __init__(self, counts: _Entries, shape: _Shape, settings: Settings):
        self.shape, self.settings, self.words, self.count, self.context = shape, settings, counts.words, counts.values, counts.contexts
        word = np.repeat(np.arange(len(counts.words)), counts.sizes)
        self.often = np.bincount(word, self.count, len(self.words)).astype(np.int64)
        self.code = word * shape.contexts + self.context
        parent = self.code // _CHILDREN
        fresh = np.diff(parent, prepend=-1) != 0
        self.parent_code, self.up = parent[fresh], np.cumsum(fresh) - 1
        self.parent_word, self.parent = np.divmod(self.parent_code, shape.parents)

    def start(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One table for every dish of every restaurant."""
        return np.ones(len(self.code), np.int64), np.ones(len(self.parent_code), np.int64), np.ones(len(self.words), np.int64)

    def seatings(self, past: list[_Sums], vocabulary: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables of leaves, parents and root at the start and after a sweep for each of the ``past`` sums."""
        rng = np.random.default_rng(seed)
        (d2, d1, d0), (s2, s1, s0) = self.settings.discounts, self.settings.strengths
        seating = self.start()
        yield seating
        for sums in past:
            _, stay, at_root = self.levels(seating, sums, vocabulary)
            guests = sums.contexts.reshape(-1, _CHILDREN).sum(1)
            at_parent = (stay[:-1] + (s1 + d1 * sums.parents[self.parent]) * at_root[self.parent_word]) / (s1 + guests[self.parent])
            leaf = _seat(self.count, (s2 + d2 * sums.contexts[self.context]) * at_parent[self.up], d2, rng)
            below = np.bincount(self.up, leaf, len(self.parent_code)).astype(np.int64)
            middle = _seat(below, (s1 + d1 * sums.parents[self.parent]) * at_root[self.parent_word], d1, rng)
            root = np.bincount(self.parent_word, middle, len(self.words)).astype(np.int64)
            top = _seat(root, np.full(len(root), (s0 + d0 * sums.root) / (vocabulary + 1)), d0, rng)
            seating = leaf, middle, top
            yield seating

    def levels(self, seating: tuple, sums: _Sums, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Discounted customers of leaves and parents, and the root's probabilities; the last item of each is for what is new."""
        (leaf, middle, top), (d2, d1, d0), (_, _, s0) = seating, self.settings.discounts, self.settings.strengths
        below = np.bincount(self.up, leaf, len(self.parent_code))
        root = np.bincount(self.parent_word, middle, len(self.words)) - d0 * top
        at_root = (np.append(root, 0) + (s0 + d0 * sums.root) / (vocabulary + 1)) / (s0 + sums.parents.sum())
        return np.append(self.count - d2 * leaf, 0), np.append(below - d1 * middle, 0), at_root

    def tables(self, seating: tuple) -> np.ndarray:
        """The bucket's part of the sums."""
        leaf, middle, top = seating
        return np.concatenate([np.bincount(self.context, leaf, self.shape.contexts), np.bincount(self.parent, middle, self.shape.parents),
                               [top.sum()]]).astype(np.int64)


def _find(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Place of each asked value among the sorted ``known`` ones, or their number if it is missing."""
    if not len(known):
        return np.zeros(len(asked), np.int64)
    place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[place] == asked, place, len(known))


@dataclass
class _Totals:
    """What the buckets must know of each other: customers by context, tokens, words, and sums before each sweep."""

    customers: np.ndarray
    tokens: int
    vocabulary: int
    past: list[_Sums]


def _add(shape: _Shape, settings: Settings, totals: _Totals | None):
    """Sums over a task's buckets: customers, tokens, words and first tables, or the tables after the next sweep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(batch.num_rows):
                bucket = _Bucket(_Entries.read(batch, at), shape, settings)
                if totals is None:
                    own = np.concatenate([np.bincount(bucket.context, bucket.count, shape.contexts),
                                          [bucket.count.sum(), len(bucket.words)], bucket.tables(bucket.start())]).astype(np.int64)
                else:
                    *_, last = bucket.seatings(totals.past, totals.vocabulary, batch["bucket"][at].as_py())
                    own = bucket.tables(last)
                total = total + own
        if np.ndim(total):
            place = np.flatnonzero(total)
            yield pa.record_batch([place, total[place]], names=["place", "total"])

    return run


class _Predictor:
    """Probabilities of one bucket's words after any context, averaged over the last sweeps."""

    def __init__(self, bucket: _Bucket, totals: _Totals, seed: int):
        self.bucket, self.totals = bucket, totals
        (_, d1, _), (s2, s1, _) = bucket.settings.discounts, bucket.settings.strengths
        d2, keep = bucket.settings.discounts[0], bucket.settings.samples
        seatings = deque(bucket.seatings(totals.past[:-1], totals.vocabulary, seed), keep)
        self.samples = []
        for seating, sums in zip(seatings, totals.past[-keep:]):
            leave, stay, at_root = bucket.levels(seating, sums, totals.vocabulary)
            guests = s1 + sums.contexts.reshape(-1, _CHILDREN).sum(1)
            self.samples.append((leave, stay, at_root, (s2 + d2 * sums.contexts) / (s2 + totals.customers), 1 / guests,
                                 (s1 + d1 * sums.parents) / guests))
        self.seats = s2 + totals.customers
        often = np.append(bucket.often, 0)
        self.known = often > 0
        self.plain = np.log10((often + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1)))

    def scores(self, asked: _Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token's word is known, and its log probability by frequency and by the model."""
        bucket, shape = self.bucket, self.bucket.shape
        word = np.repeat(_find(bucket.words, asked.words), asked.sizes)
        code = word * shape.contexts + asked.contexts
        leaf, above, parent = _find(bucket.code, code), _find(bucket.parent_code, code // _CHILDREN), asked.contexts // _CHILDREN
        chance = sum(leave[leaf] / self.seats[asked.contexts]
                     + back[asked.contexts] * (stay[above] * part[parent] + up[parent] * at_root[word])
                     for leave, stay, at_root, back, part, up in self.samples)
        return self.known[word], self.plain[word], np.log10(chance / len(self.samples))


_DEALT = _COUNTS + ", task int, part long, size int, ids binary, lengths binary"
_DEALT_ARROW = pa.schema([*_COUNTS_ARROW, ("task", pa.int32()), ("part", pa.int64()), ("size", pa.int32()),
                          ("ids", pa.binary()), ("lengths", pa.binary())])


def _deal(shape: _Shape, tasks: dict[int, list[int]]):
    """Tokens of a slice of texts, one row per bucket; the first row also has the texts' ids and lengths.

    ``tasks`` lists the tasks of each bucket that has several; any other has the task of its own number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                found, lengths = _tokens(part, shape.contexts)
                ids = part["doc_id"].to_numpy()
                # Slices with the same ids in the same order share a name, and their sums are added.
                name = int(mix(ids.view(np.uint64) + mix(np.arange(len(ids), dtype=np.uint64))).sum().view(np.int64))
                rows = [{"bucket": b, **own.packed(), "task": tasks[b][name % len(tasks[b])] if b in tasks else b,
                         "part": name, "size": len(ids)} for b, own in found.dealt(shape.buckets)]
                rows[0] |= {"ids": _planes(ids, np.int64), "lengths": _planes(lengths, np.int64)}
                yield pa.RecordBatch.from_pylist(rows, schema=_DEALT_ARROW)

    return run


_PARTS = "part long, size int, ids binary, lengths binary, docs binary, known binary, base binary, score binary"
_PARTS_ARROW = pa.schema([("part", pa.int64()), ("size", pa.int32()),
                          *[(name, pa.binary()) for name in ("ids", "lengths", "docs", "known", "base", "score")]])


def _score(shape: _Shape, settings: Settings, totals: _Totals):
    """Sums of one slice's and bucket's log probabilities by text; a bucket's counts come before its tokens."""
    nothing = _Entries(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, predictor = None, None
        for batch in batches:
            rows = []
            for at in range(batch.num_rows):
                bucket, counts = batch["bucket"][at].as_py(), not batch["part"][at].is_valid
                if counts or bucket != held:
                    known = _Entries.read(batch, at) if counts else nothing
                    predictor = None  # frees the last bucket before the next one is built
                    held, predictor = bucket, _Predictor(_Bucket(known, shape, settings), totals, bucket)
                if counts:
                    continue
                asked = _Entries.read(batch, at)
                known, base, score = predictor.scores(asked)
                docs, place = np.unique(asked.values, return_inverse=True)
                rows.append({name: batch[name][at].as_py() for name in ("part", "size", "ids", "lengths")} | {
                    "docs": _planes(docs, np.uint32), "known": _planes(np.bincount(place, known), np.uint32),
                    "base": _planes(np.bincount(place, base), np.float64), "score": _planes(np.bincount(place, score), np.float64)})
            yield pa.RecordBatch.from_pylist(rows, schema=_PARTS_ARROW)

    return run


_SUMS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from the sums of all buckets."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for at in range(batch.num_rows):
            size = batch["size"][at].as_py()
            ids, sums = held.setdefault(batch["part"][at].as_py(), (np.zeros(size, np.int64), np.zeros((4, size))))
            if batch["ids"][at].is_valid:
                ids[:] = _numbers(batch, "ids", at, np.int64)
                sums[0] += _numbers(batch, "lengths", at, np.int64)
            docs = _numbers(batch, "docs", at, np.uint32)
            for place, (name, kind) in enumerate([("known", np.uint32), ("base", np.float64), ("score", np.float64)], 1):
                sums[place, docs] += _numbers(batch, name, at, kind)
    for ids, (lengths, known, base, score) in held.values():
        yield pa.record_batch([ids, lengths.astype(np.int64), known.astype(np.int64), base, score], names=_SUMS)


def score_texts(df: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id",
                settings: Settings = Settings()) -> DataFrame:
    """Log10 probability of every text under a model of the texts that ``learn`` selects.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Words have A-Z in lower case and
    each text ends with an end token, so null and empty texts have one token. ``n_known`` counts tokens seen
    while learning and ``base_score`` is the log10 probability by smoothed word frequency. All unseen
    words share one place in the vocabulary. ``10 ** (-score / n_tokens)`` is the perplexity. Rows that share
    an id, null included, are summed into one. Ids must be integers. If ``learn`` selects nothing, all
    words are equally likely. A null choice counts as not selected. An empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    absent = F.lit(-(1 << 63))
    texts = df.select(F.coalesce(F.col(doc_id).cast("long"), absent).alias("doc_id"), F.col(text).alias("text"),
                      F.coalesce(learn, F.lit(False)).alias("learn"))
    shape = _Shape.of(texts.count())
    counts = settle(texts.where("learn").select("text").mapInArrow(_count(shape), _COUNTS)
                    .repartitionById(shape.buckets, F.col("bucket")).mapInArrow(_merge(shape), _COUNTS + ", tokens long"))

    def gathered(size: int, totals: _Totals | None) -> np.ndarray:
        found = (counts.mapInArrow(_add(shape, settings, totals), "place long, total long")
                 .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
        total = np.zeros(size, np.int64)
        total[found["place"].to_numpy()] = found["total"].to_numpy()
        return total

    tables = shape.contexts + shape.parents + 1
    first = gathered(shape.contexts + 2 + tables, None)
    customers, (tokens, vocabulary), start = np.split(first, [shape.contexts, shape.contexts + 2])
    totals = _Totals(customers, int(tokens), int(vocabulary), [_Sums.split(start, shape)])
    for _ in range(settings.burn_in + settings.samples):
        totals.past.append(_Sums.split(gathered(tables, totals), shape))

    # A bucket with more than twice its share of the tokens gets another task for each such amount.
    share = max(1, 2 * totals.tokens // shape.buckets)
    tasks, used = {}, shape.buckets
    for row in counts.where(F.col("tokens") >= share).select("bucket", F.expr(f"int(tokens div {share})").alias("more")).orderBy("bucket").collect():
        tasks[row.bucket] = [row.bucket, *range(used, used + row.more)]
        used += row.more
    own = F.array("bucket")
    if tasks:
        several = F.create_map(*[part for bucket, ids in tasks.items() for part in (F.lit(bucket), F.array(*map(F.lit, ids)))])
        own = F.coalesce(several[F.col("bucket")], own)
    models = counts.withColumn("task", F.explode(own)).drop("tokens")
    parts = (texts.mapInArrow(_deal(shape, tasks), _DEALT).unionByName(models, allowMissingColumns=True)
             .repartitionById(used, F.col("task")).sortWithinPartitions(F.asc_nulls_first("part"))
             .mapInArrow(_score(shape, settings, totals), _PARTS))
    return parts.repartition("part").mapInArrow(_add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double").groupBy(
        "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(totals.tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"),
    ).withColumn("doc_id", F.nullif("doc_id", absent))
