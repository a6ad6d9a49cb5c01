"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies, mostly a fraction. Documents are
paired; chance moves mass (words) from one to the other until one of them is copied a whole number of
times. Expectations and the source's total stay as they were, so the words taken come out within one
document of the target. Groups of documents are rounded apart, and what each leaves over (one document
at most) is paired again, level by level, up a tree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import settle
from quarry.session import ship_package

_FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Target size per source from ``source`` and ``size`` rows: ``source_size`` and ``target``.

    Sources in code point order, null last, take the ``weights`` in turn and share ``share`` times the
    total size by them. No target exceeds ``cap`` times its source; what a full source leaves is shared
    again by weight. Windows here run over one row per source.
    """
    whole = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*map(F.lit, map(float, weights)))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("weight", F.get(listed, (F.row_number().over(whole) - 1) % len(weights)))
                  .withColumn("limit", cap * F.col("source_size")))
    # With sources in order of fullness, the first k are full; the level fits where the next is not.
    fullness = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before, rest = fullness.rowsBetween(Window.unboundedPreceding, -1), fullness.rowsBetween(0, Window.unboundedFollowing)
    goal = F.least(share * F.sum("source_size").over(every), F.sum("limit").over(every))
    level = (goal - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = per_source.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return leveled.withColumn("water", F.max(fits).over(every)).select(
        "source", "source_size",
        F.least(F.coalesce(F.col("water") * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"))


def _rounding(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The rounding of one group of documents, drawing from ``seed``."""
    return lambda group: _round_pairs(group, seed, last)


def _round_pairs(group: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Pair the open documents of one group until at most one is left (none if ``last``)."""
    group = group.sort_values(["order", "size"], kind="stable", ignore_index=True)
    share, size = group["open"].to_numpy(copy=True), group["size"].to_numpy(float)
    chance = np.random.default_rng([seed, int(group["node"].iloc[0]), len(group)]).random(len(group))
    held = -1
    for i in np.flatnonzero((share > 0) & (share < 1)):
        if size[i] == 0:  # carries no words, so it can't be weighed against another
            share[i] = float(chance[i] < share[i])
            continue
        if held < 0:
            held = i
            continue
        up = min((1 - share[held]) * size[held], share[i] * size[i])
        down = min(share[held] * size[held], (1 - share[i]) * size[i])
        moved = up if chance[i] * (up + down) < down else -down
        filled, emptied = (held, i) if moved > 0 else (i, held)
        one_full = (1 - share[filled]) * size[filled] <= share[emptied] * size[emptied]
        share[filled] += abs(moved) / size[filled]
        share[emptied] -= abs(moved) / size[emptied]
        if one_full:
            share[filled], held = 1.0, emptied
        else:
            share[emptied], held = 0.0, filled
        if min(share[held], 1 - share[held]) < 1e-9:
            share[held] = round(share[held])
            held = -1
    if last and held >= 0:
        share[held] = float(chance[held] < share[held])
    group["open"] = share
    return group


def choose_copies(df: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
                  weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                  seed: int = 17, leaf_rows: int = 20_000) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies``.

    ``size`` is the column expression to balance by; null counts as 0. Rows with equal id and source
    are one document with their summed size. Null ids and sources are values like any other. ``copies``
    is the target's share of the source, rounded up or down, so ``cap`` bounds it. A document without
    size is copied by the same odds. The result depends on the rows and ``seed`` alone, not on how rows
    are partitioned. An empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    docs = (df.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                      F.coalesce(size, F.lit(0)).cast("long").alias("size"))
            .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    # As text, ids and nulls pass through pandas unchanged.
    kind = docs.schema["doc_id"].dataType
    docs = settle(docs.withColumn("doc_id", F.col("doc_id").cast("string")))
    targets = source_targets(docs, weights, share, cap)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    leaves = max(1, docs.count() // leaf_rows)
    state = (docs.join(targets, docs.source.eqNullSafe(targets.source)).drop(targets.source)
             .withColumn("whole", F.floor(ratio).cast("int")).withColumn("open", ratio - F.floor(ratio))
             .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("node", F.pmod("order", F.lit(leaves))))
    done, level = None, 0
    while True:
        last = leaves == 1
        state = settle(state.groupBy("source", "node").applyInPandas(_rounding(seed + level, last), state.schema))
        fixed = state.where((F.col("open") == 0) | (F.col("open") == 1))
        done = fixed if done is None else done.unionByName(fixed)
        if last:
            break
        leaves, level = -(-leaves // _FAN_IN), level + 1
        state = (state.where((F.col("open") > 0) & (F.col("open") < 1))
                 .withColumn("node", F.pmod("node", F.lit(leaves))))
    return done.select(F.col("doc_id").cast(kind), "source", "size", "source_size", "target",
                       (F.col("whole") + F.col("open").cast("int")).alias("copies"))


def mix(df: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mixed table: each row of ``df`` as often as ``choose_copies`` says, with the columns of ``df``."""
    chosen = (choose_copies(df, size, doc_id, source, **options).where("copies > 0")
              .select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("copies").alias("__copies")))
    repeated = df.join(chosen, df[doc_id].eqNullSafe(F.col("__id")) & df[source].eqNullSafe(F.col("__source")))
    return repeated.select(*[df[c] for c in df.columns],
                           F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")
