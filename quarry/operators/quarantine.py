"""Loading rows into a constrained target while quarantining the rows it would reject.

Constraint checks run as set operations over the whole input, so each rejected
row gets its reason in one pass instead of by repeated failed writes:
``null_name`` (NOT NULL), ``too_long`` (column widths) and ``duplicate_key``
(primary key: the first eligible row of a key in load order wins). The
invariant is source = written + rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def judge(rows: DataFrame, key: str, order_by: Sequence[str], not_null: Sequence[str],
          widths: dict[str, int], already_loaded: DataFrame | None = None) -> DataFrame:
    """Each row with ``outcome`` ('written' or 'rejected') and ``reason`` (NULL when written).

    ``already_loaded`` holds keys present in the target before this run; a row
    of such a key is a duplicate. The first eligible row per key is chosen with
    a ``min_by`` aggregate, which combines map-side and suits hot keys.
    """
    reason: Column = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), "null_name" if c == "name" else f"null_{c}") for c in not_null]
    checks += [(F.char_length(F.col(c)) > n, "too_long") for c, n in widths.items()]
    for cond, label in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    judged = rows.withColumn("_reason", reason)
    order = F.struct(*[F.col(c) for c in order_by])
    firsts = (judged.filter(F.col("_reason").isNull())
              .groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in order_by]), order).alias("_first")))
    if already_loaded is not None:
        firsts = firsts.join(already_loaded.select(key).distinct(), key, "left_anti")
    marked = judged.join(firsts, key, "left")
    is_first = F.col("_first").isNotNull() & (order == F.col("_first"))
    final_reason = F.coalesce(F.col("_reason"), F.when(~is_first, F.lit("duplicate_key")))
    return (marked.withColumn("reason", final_reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), "written").otherwise("rejected"))
            .drop("_reason", "_first"))


def pending(source: DataFrame, written: DataFrame, quarantined: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source rows neither written nor quarantined yet, so a rerun resumes where it failed."""
    done = written.select(*key).unionByName(quarantined.select(*key)).distinct()
    return source.join(done, list(key), "left_anti")


def resume_load(spark: SparkSession, source: DataFrame, target: str, quarantine: str, key: Sequence[str],
                accepted: Column) -> DataFrame:
    """Load the distinct ``source`` rows that no earlier run has handled; all handled rows with ``outcome`` and ``run``.

    Rows for which ``accepted`` is true are appended to the Parquet folder ``target``, the others to ``quarantine``.
    What these two hold tells what earlier runs have finished, wherever they broke off: a write that failed
    leaves no rows. ``run`` numbers the runs from 1. Running again with the same source adds nothing.
    """
    shape = source.withColumn("run", F.lit(1)).schema
    stored = {place: spark.read.schema(shape).parquet(place) if _exists(spark, place) else spark.createDataFrame([], shape)
              for place in (target, quarantine)}
    written, refused = stored[target], stored[quarantine]
    run = (written.select("run").unionAll(refused.select("run")).agg(F.max("run")).first()[0] or 0) + 1
    todo = pending(source.distinct(), written, refused, key).withColumn("run", F.lit(run))
    good = F.coalesce(accepted, F.lit(False))
    todo.filter(good).write.mode("append").parquet(target)
    todo.filter(~good).write.mode("append").parquet(quarantine)
    label = lambda place, name: spark.read.schema(shape).parquet(place).withColumn("outcome", F.lit(name))
    return label(target, "written").unionByName(label(quarantine, "quarantined"))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def isolate_rejected(df: DataFrame, write, written_keys, key: Sequence[str],
                     connection_errors: tuple = (ConnectionError, OSError)) -> DataFrame:
    """Write ``df`` with ``write(part)``; bisect parts the sink refuses until one distinct row remains.

    Before retrying a part, rows whose key ``written_keys()`` already reports are
    removed (a failed write may have committed some partitions). Connection errors
    are re-raised, never quarantined. Returns the refused rows with the error text.
    Meant for what the set-based checks cannot foresee; each attempt is one job.
    """
    cols = [F.col(c) for c in df.columns]
    todo = [(df, 0)]
    refused: list[DataFrame] = []
    attempts = 0
    while todo:
        part, depth = todo.pop()
        if attempts:
            part = part.join(written_keys().select(*key).distinct(), list(key), "left_anti")
        if part.isEmpty():
            continue
        attempts += 1
        try:
            write(part)
        except connection_errors:
            raise
        except Exception as err:
            if part.distinct().limit(2).count() == 1:  # equal rows can't be told apart, so all go
                refused.append(part.withColumn("error", F.lit(str(err))))
                continue
            half = F.pmod(F.xxhash64(*cols, F.lit(depth)), F.lit(2))
            todo.append((part.filter(half == 0), depth + 1))
            todo.append((part.filter(half == 1), depth + 1))
    if not refused:
        return df.withColumn("error", F.lit(None).cast("string")).limit(0)
    out = refused[0]
    for r in refused[1:]:
        out = out.unionByName(r)
    return out
