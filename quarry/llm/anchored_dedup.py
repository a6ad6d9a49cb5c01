"""Removing passages that an earlier document already holds, found through difference-cover anchors.

A long match between two texts may start at any two word positions. If only positions whose remainder
modulo a period lies in a difference cover are hashed, some offset below the period still puts both
texts on hashed positions, so every match of window length shares an anchor. Three positions in seven
suffice. Windows are then compared in full only where an anchor is shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared_keys import ASKED, ask, find_shared
from quarry.llm.tokens import slices, words
from quarry.session import ship_package

PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo 7 occurs between two of these


def _pairs_in(values: np.ndarray, owner: np.ndarray, listed: pa.Array) -> np.ndarray:
    """Whether each value is in the list of the row that owns it."""
    counts = np.nan_to_num(listed.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    held = listed.flatten().to_numpy(zero_copy_only=False)
    if not len(held) or not len(values):
        return np.zeros(len(values), bool)
    pair = np.dtype([("row", np.int64), ("value", np.int64)])
    table = np.empty(len(held), pair)
    table["row"], table["value"] = np.repeat(np.arange(len(counts)), counts), held
    wanted = np.empty(len(values), pair)
    wanted["row"], wanted["value"] = owner, values
    busy = counts[owner] > 0
    found = np.zeros(len(values), bool)
    # Row numbers are folded into the values, as plain integers are matched much faster than pairs.
    fold = lambda x: x["value"] ^ (x["row"] * np.int64(-7046029254386353131))
    found[busy] = np.isin(fold(wanted[busy]), fold(table))
    return found


def _anchors(window: int):
    """Ask for the anchors of each batch of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part["text"])
                at, key = found.windows(found.hashes(), window - PERIOD + 1)
                owner = found.owner[at]
                covered = np.isin((at - found.first[owner]) % PERIOD, COVER)
                yield ask(key[covered].view(np.int64), part["doc_id"].to_numpy()[owner[covered]])

    return run


def _candidates(window: int):
    """Ask for the full windows that hold a shared anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch["keys"].is_valid()), "text"):
                found = words(part["text"])
                hashes = found.hashes()
                at, key = found.windows(hashes, window - PERIOD + 1)
                owner = found.owner[at]
                hit = np.zeros(len(hashes) + 1, np.int64)
                hit[at[_pairs_in(key.view(np.int64), owner, part["keys"])] + 1] = 1
                seen = np.cumsum(hit)
                begin, whole = found.windows(hashes, window)
                near = seen[begin + PERIOD] > seen[begin]
                yield ask(whole[near].view(np.int64), part["doc_id"].to_numpy()[found.owner[begin[near]]], True)

    return run


def _cut(window: int):
    """Rebuild each text from the words outside repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, kept = [], [], []
                busy = part.filter(part["keys"].is_valid())
                found = words(busy["text"])
                begin, whole = found.windows(found.hashes(), window)
                repeated = begin[_pairs_in(whole.view(np.int64), found.owner[begin], busy["keys"])]
                step = np.zeros(len(found.starts) + window + 1, np.int64)
                step[repeated] += 1
                step[repeated + window] -= 1
                stay = np.cumsum(step)[: len(found.starts)] == 0
                row = 0
                for text, keys in zip(part["text"], part["keys"].is_valid().to_pylist()):
                    # bytes.split() without arguments parts at the same six characters as words().
                    own = (text.as_py() or "").encode().split()
                    total.append(len(own))
                    if keys:
                        own = list(compress(own, stay[found.first[row] : found.first[row + 1]].tolist()))
                        row += 1
                    removed.append(total[-1] - len(own))
                    kept.append(b" ".join(own).decode())
                yield pa.record_batch([part["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string())],
                                      names=["doc_id", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(df: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 13) -> DataFrame:
    """Texts without the passages that a document of smaller id holds: ``doc_id, n_words, n_removed, kept_text``.

    A word goes if a run of ``window`` words around it also starts in a document with a smaller id.
    Runs are judged on the texts as given, so a chain of copies keeps its first. Case and punctuation
    count. Kept words are joined by one space. Null texts have no words. Rows that repeat an id are judged
    by the same rule and never remove each other; rows with a null id are kept whole and remove nothing.
    ``doc_id`` must be an integer column. Other columns are not used. ``window`` must exceed 7.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be longer than {PERIOD} words")
    ship_package(df.sparkSession)
    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = texts.where("doc_id is not null and text is not null")

    def with_keys(keys: DataFrame) -> DataFrame:
        return texts.join(keys.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "doc_id", "left")

    anchors = find_shared(named.mapInArrow(_anchors(window), ASKED))
    repeats = find_shared(with_keys(anchors).mapInArrow(_candidates(window), ASKED), smaller=True)
    return with_keys(repeats).mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_text string")
