"""Custom keyed streaming state: trailing seven-day debit spend per account.

State is kept per account and week: for each day of the week, the total of the debits that count for it, which are those
of the day itself and of the six days before. So each debit adds to totals of at most two weeks, and reports the one of
its own day as known at that moment. Debits of one week are handled in arrival order. Weeks are blocks of seven UTC
dates and arrival times epoch microseconds, both computed in Spark, so the result does not depend on the session zone.

Each week has its own timer. It leaves the state once the arrival watermark is ``KEEP_DAYS`` past its last day, also while
its account stays busy. A busy account's weeks are spread over all tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions.columns import normalized_kind, utc_date
from quarry.session import ship_package

EPOCH = dt.date(1970, 1, 1)
OUTPUT_SCHEMA = "op_id long, accno string, day date, spend_7d long"
WINDOW_DAYS = 7
STATE_SCHEMA = ", ".join(f"day{i} long" for i in range(WINDOW_DAYS))
KEEP_DAYS = 7
DAY_MS = 86_400_000


def _spend(key: tuple[str, int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Running totals of one account's days of a week over the debits of a micro-batch."""
    if state.hasTimedOut:
        state.remove()
        return
    account, first = key[0], int(key[1]) * WINDOW_DAYS
    parts = list(frames)
    rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    order = np.lexsort((rows["op_id"].to_numpy(), rows["arrival_us"].to_numpy()))
    amount, day = rows["amount"].to_numpy()[order].astype(np.int64), rows["day_no"].to_numpy()[order] - first
    age = np.arange(WINDOW_DAYS) - day[:, None]
    totals = np.where((age >= 0) & (age < WINDOW_DAYS), amount[:, None], 0).cumsum(axis=0)
    if state.exists:
        totals += np.array(state.get)
    state.update(tuple(totals[-1].tolist()))
    state.setTimeoutTimestamp(max((first + WINDOW_DAYS + KEEP_DAYS) * DAY_MS, state.getCurrentWatermarkMs() + 1))
    own = np.flatnonzero(day >= 0)
    if len(own):
        dates = [EPOCH + dt.timedelta(days=first + i) for i in range(WINDOW_DAYS)]
        yield pd.DataFrame({"op_id": rows["op_id"].to_numpy()[order[own]], "accno": account,
                            "day": [dates[i] for i in day[own]], "spend_7d": totals[own, day[own]]})


def trailing_debit_spend(ops: DataFrame, arrival_delay: str = "1 hour") -> DataFrame:
    """Per-debit trailing spend over a stream of account operations (append mode).

    Re-landed copies are dropped first (state bounded by the arrival watermark, which also drives the timers).
    A debit that arrives more than ``KEEP_DAYS`` after its day may report a total without earlier debits.
    """
    ship_package(ops.sparkSession)
    day = F.datediff(utc_date("op_ts"), F.lit(EPOCH))
    debits = (ops.withWatermark("recorded_at", arrival_delay)
              .dropDuplicates(["op_id", "recorded_at"])
              .withColumn("op_kind", normalized_kind("operation"))
              .filter((F.col("op_kind") == "debit") & F.col("amount").isNotNull())
              .select("op_id", "accno", "amount", day.alias("day_no"), F.unix_micros("recorded_at").alias("arrival_us"), "recorded_at",
                      F.explode(F.sequence(F.floor(day / WINDOW_DAYS), F.floor((day + WINDOW_DAYS - 1) / WINDOW_DAYS))).alias("week")))
    return debits.groupBy("accno", "week").applyInPandasWithState(
        _spend, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
