"""Which documents hold a key that other documents hold too, without gathering a key's documents.

Each task compares the documents of one batch first. Keys that meet there are known to be shared, so
only one row per batch and key travels to its key's partition, however many documents hold the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASKED = "key long, doc_id long, known boolean"
SHARED = "doc_id long, key long"


def _runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of equal keys, and the run that each row belongs to."""
    begins = np.ones(len(key), bool)
    begins[1:] = key[1:] != key[:-1]
    return np.flatnonzero(begins), np.cumsum(begins) - 1


def ask(key: np.ndarray, doc: np.ndarray, smaller: bool = False) -> pa.RecordBatch:
    """Rows for ``find_shared`` from one batch's (key, document) pairs.

    Rows with ``known`` true are settled: their document shares the key. Those with false wait for the
    answer of the key's partition; null marks a settled row that stands there for its batch. With ``smaller``, a document shares a key only with documents of smaller id.
    """
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[fresh], doc[fresh]
    starts, _ = _runs(key)
    first = np.zeros(len(key), bool)
    first[starts] = True
    known = ~first
    sure = np.zeros(len(starts), bool) if smaller else np.diff(np.append(starts, len(key))) > 1
    rows = pa.record_batch([
        np.concatenate([key[first], key[known]]), np.concatenate([doc[first], doc[known]]),
        pa.array(np.concatenate([np.zeros(len(starts), bool), np.ones(int(known.sum()), bool)]),
                 mask=np.concatenate([sure, np.zeros(int(known.sum()), bool)]))], names=["key", "doc_id", "known"])
    # Side by side, a document's rows take much less room in the shuffle.
    return rows.take(pa.array(np.argsort(rows["doc_id"].to_numpy(), kind="stable")))


def find_shared(asked: DataFrame, smaller: bool = False, classes: bool = False) -> DataFrame:
    """The (``doc_id``, ``key``) pairs whose key another document (with a smaller id) holds too.

    A pair may occur once for every batch that asked for it, so pairs are distinct if each id is in one
    batch only. Set ``classes`` if an id stands for a class of texts that may fill many batches.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, settled = [], [], []
        for batch in batches:
            known = batch["known"].fill_null(False).to_numpy(zero_copy_only=False)
            key, doc = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            if known.any():
                yield pa.record_batch([doc[known], key[known]], names=["doc_id", "key"])
            keys.append(key[~known])
            docs.append(doc[~known])
            settled.append(batch["known"].is_null().to_numpy(zero_copy_only=False)[~known])
        if not keys:
            return
        key, doc = np.concatenate(keys), np.concatenate(docs)
        order = np.lexsort((doc, key))
        key, doc, sure = key[order], doc[order], np.concatenate(settled)[order]
        starts, run = _runs(key)
        if not len(starts):
            return
        least = doc[starts]
        most = doc[np.append(starts[1:], len(key)) - 1]
        shared = doc > least[run] if smaller else (least != most)[run] | sure
        yield pa.record_batch([doc[shared], key[shared]], names=["doc_id", "key"])

    # Settled pairs may go anywhere, so they follow their document instead of a key that many hold.
    spread = F.xxhash64("doc_id", "key") if classes else F.xxhash64("doc_id")
    place = F.when(F.col("known"), spread).otherwise(F.col("key"))
    return asked.repartition(place).mapInArrow(answer, SHARED)
