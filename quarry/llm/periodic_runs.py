"""Stretches of a text that repeat one group of words over and over.

Suffixes of a text are united by falling length of the beginning that they share, like edges in Kruskal's
method. Each class keeps its positions in order. When a union makes two positions neighbours and they lie
no further apart than their suffixes agree, the words between them repeat: a run begins there, and their
distance is its smallest period, as a smaller one would have put another position between them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import Words, mix, slices, words
from quarry.session import ship_package

RUNS = "array<struct<start: long, length: long, period: long>>"


def _with_ends(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, with one of its own after each text, and the place of each text's first one."""
    rows = np.arange(len(found.first) - 1, dtype=np.uint64)
    place = found.first[:-1] + np.arange(len(rows))
    symbols = np.empty(len(found.starts) + len(rows), np.uint64)
    ends = place + found.counts
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    # Equal words of two texts get different symbols, so suffixes are compared within a text only.
    symbols[inside] = mix(found.hashes() + mix(rows + np.uint64(1))[found.owner])
    symbols[ends] = mix(~rows)
    return symbols, place


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values differs from the one before it."""
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return fresh


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for k = 0, 1, ... a class per suffix that is equal if 2**k symbols are."""
    order = np.argsort(symbols, kind="stable")
    fresh = _starts(symbols[order])
    slots, at = np.arange(len(symbols)), order
    levels = [np.zeros(len(symbols), np.int32)]
    width = 0
    while True:
        classes = levels[-1].copy() if width else levels.pop()
        classes[at] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        levels.append(classes)
        width = 2 * width or 1
        slots = slots[~(fresh & np.append(fresh[1:], True))]  # a suffix alone in its class has its place
        if not len(slots):
            return order, levels
        at = order[slots]
        pair = classes[at].astype(np.int64) * len(symbols) + classes[at + width]
        by = np.argsort(pair, kind="stable")
        at = order[slots] = at[by]
        fresh = _starts(pair[by])


def _shared(left: np.ndarray, right: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix of ``left`` shares with that of ``right``."""
    total = np.zeros(len(left), np.int64)
    for power in reversed(range(len(levels))):
        total += (levels[power][left + total] == levels[power][right + total]).astype(np.int64) << power
    return total


def _neighbours(edges: Iterable[tuple[int, int, int]], times: int) -> Iterator[tuple[int, int, int]]:
    """Position, distance and shared length of positions that a union makes neighbours, if close enough.

    ``edges`` hold two positions and their shared length, longest first.
    """
    held: dict[int, list[int]] = {}
    for left, right, shared in edges:
        large, small = held.setdefault(left, [left]), held.setdefault(right, [right])
        if len(large) < len(small):
            large, small = small, large
        reach = shared // (times - 1)
        before = -1
        for number, position in enumerate(small):
            slot = bisect_left(large, position)
            if slot and large[slot - 1] != before and position - large[slot - 1] <= reach:
                yield large[slot - 1], position - large[slot - 1], shared
            if slot < len(large) and large[slot] - position <= reach and (
                    number + 1 == len(small) or small[number + 1] > large[slot]):
                yield position, large[slot] - position, shared
            large.insert(slot, position)
            held[position] = large
            before = position


def _runs(found: Words, shortest: int, times: int) -> tuple[np.ndarray, ...]:
    """Text, first word, length and period of every run, in order."""
    symbols, place = _with_ends(found)
    if not len(found.starts):
        return (np.zeros(0, np.int64),) * 4
    order, levels = _sort_suffixes(symbols)
    least = min(max(shortest - period, (times - 1) * period) for period in range(1, shortest + 1))
    near = levels[min(least.bit_length(), len(levels)) - 1][order]
    close = np.flatnonzero(near[1:] == near[:-1])
    left, right = order[close], order[close + 1]
    shared = _shared(left, right, levels)
    by = np.argsort(-shared, kind="stable")
    by = by[shared[by] >= least]
    seeds = np.array(list(_neighbours(zip(left[by].tolist(), right[by].tolist(), shared[by].tolist()), times)),
                     np.int64).reshape(-1, 3)
    at, period, shared = seeds.T
    # Further on in a run, the word before repeats as well.
    first = (at == 0) | (symbols[at - 1] != symbols[at - 1 + period])
    keep = first & (period + shared >= shortest)
    at, period, shared = at[keep], period[keep], shared[keep]
    by = np.lexsort((period, at))
    at, period, shared = at[by], period[by], shared[by]
    row = np.searchsorted(place, at, side="right") - 1
    return row, at - place[row], period + shared, period


def find_runs(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shortest: int = 6, times: int = 4) -> DataFrame:
    """Runs of every text, and the text without their repetitions: ``doc_id, n_words, runs, collapsed_text``.

    A run is a stretch of at least ``shortest`` words and at least ``times`` its smallest period that cannot
    be extended with that period. ``runs`` lists first word (from 0), length and period by first word, then
    period. ``collapsed_text`` lacks the words that follow a run's first period in any run; the others are joined
    by one space. Words lie between ASCII white space; case and punctuation count.

    Each row is judged alone, so repeated rows and ids, null ids and empty tables are all fine. Null and empty
    texts have no runs and an empty ``collapsed_text``. A text is held whole in its task's memory, with about
    200 bytes a word. Other columns are not used.
    """
    if times < 2 or shortest < 2:
        raise ValueError("a run repeats its words at least twice")
    ship_package(df.sparkSession)
    kind = df.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part["text"])
                row, start, length, period = _runs(found, shortest, times)
                step = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(step, found.first[row] + start + period, 1)
                np.add.at(step, found.first[row] + start + length, -1)
                stay = np.cumsum(step) == 0
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
                kept = []
                for i, own in enumerate(part["text"]):
                    # bytes.split() without arguments parts at the same six characters as words().
                    own = (own.as_py() or "").encode().split()
                    if bounds[i] < bounds[i + 1]:
                        own = compress(own, stay[found.first[i] : found.first[i + 1]].tolist())
                    kept.append(b" ".join(own).decode())
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                yield pa.record_batch([part["doc_id"], pa.array(found.counts, pa.int64()),
                                       pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(kept, pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed_text"])

    return df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed_text string")
