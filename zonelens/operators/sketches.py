"""Approximate aggregates for fast answers over very large report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_ids(rows: DataFrame, keys=("community", "week_index"), id_col: str = "acci_id",
                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per key (null ids excluded); partial aggregation keeps hot keys cheap."""
    return rows.where(F.col(id_col).isNotNull()).groupBy(*keys).agg(
        F.approx_count_distinct(id_col, rsd).alias("distinct_ids")
    )


def approx_quantiles(rows: DataFrame, value: str, by: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Exact row counts and approximate quantiles per group (rank error about 1 / accuracy)."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = rows.groupBy(by).agg(F.count("*").alias("rows"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(by, "rows", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def frequent_values(rows: DataFrame, col: str, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Values making up at least ``share`` of all rows (nulls counted in the total, never reported).

    Pass one counts rows per 64-bit hash of the value, so long distinct texts
    are shuffled as 8-byte keys after map-side combining.  At most
    ``1 / (share - slack)`` hashes can reach ``(share - slack) * n``; only those
    are kept (a provably small set, broadcast) and pass two counts their exact
    values.  The counts reported are exact.
    """
    n = rows.count()
    floor = (share - slack) * n
    hashed = rows.where(F.col(col).isNotNull()).select(col, F.xxhash64(col).alias("_h"))
    heavy = hashed.groupBy("_h").agg(F.count("*").alias("_n")).where(F.col("_n") >= floor).select("_h")
    candidates = hashed.join(F.broadcast(heavy), "_h", "left_semi")
    exact = candidates.groupBy(col).agg(F.count("*").alias("estimated_count"))
    return exact.where(F.col("estimated_count") >= F.lit(share * n))
