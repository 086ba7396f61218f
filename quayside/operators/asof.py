"""Point-in-time (as-of) join of facts to type 2 dimension versions.

A fact row at instant ``t`` takes the version of the same natural key whose window
``effective_from <= t < effective_to`` holds ``t``; when windows overlap (possible when
source times do not advance) the highest version number wins; when none holds ``t``
the fact gets NULLs (callers map that to the unknown member).

Overlaps are resolved once on the dimension side. One pass over each key's windows, in
order of their start, splits them into stretches that don't touch each other; almost all
hold a single window. Only where windows do overlap are they cut into elementary
intervals, each carrying its winning version. That takes one shuffle of the dimension by
key, and each version is held once. The fact side then needs a plain equi-join with a
range condition that matches at most one row, so the large side is never deduplicated
after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def winning_intervals(
    dim: DataFrame,
    key: str,
    take: Sequence[str],
    version: str = "version_number",
    start: str = "effective_from",
    end: str = "effective_to",
    prefix: str = "__d_",
) -> DataFrame:
    """Non-overlapping ``[__from, __to)`` intervals per ``key`` with the winning version.

    Output: ``__k`` (the key), ``__from``, ``__to`` and the ``take`` columns of the
    winning version renamed with ``prefix``: one row per elementary interval covered by
    at least one window. Versions with a NULL or empty window cover nothing.
    """
    windows = dim.filter(F.col(key).isNotNull() & (F.col(start) < F.col(end))).select(
        F.col(key).alias("__k"),
        F.struct(
            F.col(version).alias("v"), F.col(start).alias("f"), F.col(end).alias("e"),
            *[F.col(c).alias(f"a{i}") for i, c in enumerate(take)],
        ).alias("__w"),
    )
    by_start = Window.partitionBy("__k").orderBy("__w.f")
    latest_end = F.max("__w.e").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(latest_end > F.col("__w.f"), 0).otherwise(1)
    stretch = F.sum("__opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stretches = (
        windows.withColumn("__opens", opens).withColumn("__stretch", stretch)
        .groupBy("__k", "__stretch").agg(F.collect_list("__w").alias("__all"))
    )
    bounds = F.array_sort(F.array_distinct(F.concat(F.col("__all.f"), F.col("__all.e"))))
    cut = stretches.withColumn("__bounds", bounds).select("__k", F.explode(F.zip_with(
        F.slice("__bounds", F.lit(1), F.size("__bounds") - 1),
        F.slice("__bounds", F.lit(2), F.size("__bounds") - 1),
        lambda lower, upper: F.struct(
            lower.alias("from"), upper.alias("to"),
            F.array_max(F.filter("__all", lambda w: (w["f"] <= lower) & (lower < w["e"]))).alias("w"),
        ),
    )).alias("__i"))
    return cut.select(
        "__k", F.col("__i.from").alias("__from"), F.col("__i.to").alias("__to"),
        *[F.col(f"__i.w.a{i}").alias(prefix + c) for i, c in enumerate(take)],
    )


SKEW_ROWS_CONF = "spark.quayside.skewRowsPerKey"
SKEW_ROWS_DEFAULT = 2_000_000
SKEW_SALTS_CONF = "spark.quayside.skewSalts"
SKEW_SALTS_DEFAULT = 64


def hot_keys(rows: DataFrame, key: str, threshold: int | None = None) -> DataFrame:
    """Keys of ``rows`` holding more than ``threshold`` rows, as ``__hot_key``.

    The threshold defaults to the session setting ``spark.quayside.skewRowsPerKey``. The
    count is combined map-side, and at most ``rows / threshold`` keys can qualify, so the
    result has a proven size bound and may be broadcast. Counting a feed's raw rows bounds
    its current rows per key from above.
    """
    if threshold is None:
        threshold = int(rows.sparkSession.conf.get(SKEW_ROWS_CONF, str(SKEW_ROWS_DEFAULT)))
    return (rows.select(key).filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("__hot_key")).agg(F.count(F.lit(1)).alias("__rows"))
            .filter(F.col("__rows") > threshold).select("__hot_key"))


def as_of_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    at: Column,
    dim_key: str,
    take: Sequence[str],
    version: str = "version_number",
    prefix: str = "__d_",
    hot: DataFrame | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Left-join each fact row to the dimension version in effect at ``at``.

    ``take`` names dimension columns to bring over, renamed with ``prefix``; they are NULL
    when no version is in effect (or ``at`` / the fact key is NULL). Fact rows are never
    dropped or repeated.

    ``hot`` (one column ``__hot_key``, see ``hot_keys``) lists keys holding so many fact
    rows that one task should not join them all: their fact rows are spread over
    ``salts`` buckets by a hash of the row (deterministic, so a retried task sees the same
    split) and their few intervals are repeated once per bucket. Rows without a key, which match
    nothing, are spread the same way.
    """
    resolved = winning_intervals(dim, dim_key, take, version, prefix=prefix)
    if hot is None:
        probe = fact.withColumn("__at", at)
        joined = probe.join(
            resolved,
            (probe[fact_key] == resolved["__k"])
            & (resolved["__from"] <= probe["__at"])
            & (probe["__at"] < resolved["__to"]),
            "left",
        )
        return joined.drop("__k", "__from", "__to", "__at")

    spark = fact.sparkSession
    buckets = salts if salts is not None else int(spark.conf.get(SKEW_SALTS_CONF, str(SKEW_SALTS_DEFAULT)))
    hot = F.broadcast(hot)

    probe = fact.withColumn("__at", at).join(hot, F.col(fact_key) == F.col("__hot_key"), "left")
    row_bucket = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(buckets))
    probe = probe.withColumn(
        "__salt",
        F.when(F.col("__hot_key").isNotNull() | F.col(fact_key).isNull(), row_bucket).otherwise(F.lit(0)),
    ).drop("__hot_key")

    marked = resolved.join(hot, F.col("__k") == F.col("__hot_key"), "left")
    all_buckets = F.sequence(F.lit(0), F.lit(buckets - 1))
    spread = marked.withColumn(
        "__salt", F.explode(F.when(F.col("__hot_key").isNotNull(), all_buckets).otherwise(F.array(F.lit(0))))
    ).drop("__hot_key")

    joined = probe.join(
        spread,
        (probe[fact_key] == spread["__k"])
        & (probe["__salt"] == spread["__salt"])
        & (spread["__from"] <= probe["__at"])
        & (probe["__at"] < spread["__to"]),
        "left",
    )
    return joined.drop("__k", "__from", "__to", "__at", "__salt")
