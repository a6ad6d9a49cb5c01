"""Shards of near-equal bytes from a histogram sort over a text-ordered key.

Rows are ordered by a 64-bit key whose high bits come from the text and whose low bits come from
the row's id, so equal texts lie side by side and still can be divided. Key ranges of equal bytes
are found by counting, exactly and for all rows, the bytes below candidate boundaries; each round
looks closer only where a boundary is not yet good enough. Rows then move once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 8
_DIGITS = 12


def text_key(text: str, row_id: str) -> Column:
    """Sort key: 40 bits of the text's hash, then 24 bits of the id's hash."""
    spread = F.xxhash64(F.col(row_id)).bitwiseAND(F.lit((1 << 24) - 1))
    return F.shiftleft(F.shiftright(F.xxhash64(F.col(text)), 24), 24).bitwiseOR(spread)


def text_size(text: str) -> Column:
    """Stored size of a row: the UTF-8 bytes of its text (none for null) and a fixed header."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + F.lit(ROW_BYTES)


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """Key boundaries between ``shards`` ranges of near-equal bytes, and the number of rows.

    ``rows`` has ``key`` and ``size``. A boundary is settled once the bytes below it are within
    ``tolerance`` of a shard's size from the ideal, or once it stands at a single key. Each round
    brings at most 4,096 counts for every open boundary to the driver.
    """
    depth = min(_DIGITS, 64)
    counts = (rows.groupBy(F.shiftright("key", 64 - depth).alias("cell"))
              .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
    total, number = sum(r.bytes for r in counts), sum(r.n for r in counts)
    allowed = tolerance * total / shards
    # Ideal bytes below a boundary -> the cell that it fell into (one above all cells) and the bytes before it.
    open_at = {total * i / shards: (None, 0) for i in range(1, shards)} if total else {}
    settled = []
    while open_at:
        groups: dict[int | None, list] = {}
        for r in counts:
            parent = None if depth == _DIGITS else r.cell >> (depth - before)
            groups.setdefault(parent, []).append(r)
        held = {}
        for parent, cells in groups.items():
            cells.sort(key=lambda r: r.cell)
            held[parent] = (cells, [0, *accumulate(r.bytes for r in cells)])
        closer = {}
        for goal, (parent, below) in open_at.items():
            cells, sums = held[parent]
            at = min(bisect_right(sums, goal - below) - 1, len(cells) - 1)
            low, high = below + sums[at], below + sums[at + 1]
            after = goal - low > high - goal
            if min(goal - low, high - goal) <= allowed or depth == 64:
                settled.append((cells[at].cell + after) << (64 - depth))
            else:
                closer[goal] = (cells[at].cell, low)
        open_at, before = closer, depth
        if open_at:
            depth = min(depth + _DIGITS, 64)
            wanted = sorted({cell for cell, _ in open_at.values()})
            counts = (rows.where(F.shiftright("key", 64 - before).isin(wanted))
                      .groupBy(F.shiftright("key", 64 - depth).alias("cell"))
                      .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
    return sorted(settled), number


def shard_by_bytes(df: DataFrame, text: str = "text", row_id: str = "doc_id", shards: int = 24,
                   tolerance: float = 0.005, cell_rows: int = 100_000) -> DataFrame:
    """Give each row a ``shard`` (0 to ``shards`` - 1) and a ``slot`` without gaps from 0 in it.

    Shards hold near-equal bytes of text and follow the text-ordered key, so copies of a text share
    a shard unless a boundary has to pass through them. All columns and rows are kept; columns named
    ``shard`` and ``slot`` are replaced. Null texts count as rows without text, repeated rows are
    rows of their own, and an empty table gives an empty result. Slots are numbered within cells of
    about ``cell_rows`` rows that are cut by id, so no task holds a whole shard or group of copies.
    """
    df = df.drop("shard", "slot")
    keyed = df.select("*", text_key(text, row_id).alias("__key"), text_size(text).alias("__size"))
    splitters, number = find_splitters(
        keyed.select(F.col("__key").alias("key"), F.col("__size").alias("size")), shards, tolerance)
    # A boundary past the last key would not fit a long and has no rows above it.
    above = [(F.col("__key") >= F.lit(s)).cast("int") for s in splitters if s < 1 << 63]
    cells = max(1, number // (shards * cell_rows))
    placed = keyed.select("*", sum(above, F.lit(0)).alias("shard"),
                          F.pmod(F.xxhash64(F.lit(1), F.col(row_id)), F.lit(cells)).alias("__cell"))
    counts = placed.groupBy(F.col("shard").alias("__shard"), F.col("__cell").alias("__part")).count()
    earlier = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__shard", "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"))
    order = Window.partitionBy("shard", "__cell").orderBy("__key", row_id)
    return (placed.join(starts, (F.col("shard") == F.col("__shard")) & (F.col("__cell") == F.col("__part")))
            .withColumn("slot", F.col("__start") + F.row_number().over(order) - 1)
            .drop("__key", "__size", "__cell", "__shard", "__part", "__start"))
