"""Performance tiers, the vendor scorecard, rule-based risk and scalers.

All of them read the modelling population.  Percentile ranks come from the
distributed rank helper; tier edges are exact quantiles attached to each row
from a one-row broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.columns import bin_le
from cellarlens.functions.ranking import (
    attach_row, percentile_ranks, quantile_row)

TIERS = ["Low", "Medium", "High"]

# Scorecard dimensions: (score column, source column, weight).
SCORECARD = [
    ("Score_Profitability", "ProfitMargin", 0.30),
    ("Score_SalesVolume", "TotalSalesDollars", 0.25),
    ("Score_Inventory", "StockTurnover", 0.20),
    ("Score_PricingPower", "SalestoPurchaseRatio", 0.15),
    ("Score_AbsProfit", "GrossProfit", 0.10),
]

RISK_FEATURES = ["ProfitMargin", "StockTurnover", "GrossProfit", "SalestoPurchaseRatio"]


def _tier_label(idx: F.Column) -> F.Column:
    return (F.when(idx == 0, "Low").when(idx == 1, "Medium")
            .when(idx == 2, "High"))


def tertile_tiers(df: DataFrame, key: str) -> DataFrame:
    """Label rows Low / Medium / High by the 1/3 and 2/3 quantiles of ``key``
    (Low if key <= e1, Medium if <= e2, else High; NULL key gives NULL)."""
    thr = quantile_row(df, {"_e1": (key, 1 / 3), "_e2": (key, 2 / 3)})
    out = attach_row(df, thr)
    idx = F.when(F.col(key).isNotNull(), bin_le(["_e1", "_e2"], key))
    return out.withColumn("PerformanceCategory", _tier_label(idx)).drop("_e1", "_e2")


def performance_tiers(modelling: DataFrame) -> DataFrame:
    """CompositeScore = pct-rank(margin) + pct-rank(capped turnover), cut
    into tertiles.  Binning uses the exact rank sums, so rows with equal
    scores always share a tier."""
    ranked = percentile_ranks(modelling, {"_pm": "ProfitMargin", "_pt": "StockTurnover"})
    # avg ranks are multiples of 1/2, so this key is exact in double precision.
    key = (F.col("_avg_rank__pm") * F.col("_n__pt").cast("double")
           + F.col("_avg_rank__pt") * F.col("_n__pm").cast("double"))
    ranked = ranked.withColumn("_key", key).withColumn(
        "CompositeScore", F.col("_pm") + F.col("_pt"))
    tiered = tertile_tiers(ranked, "_key")
    return tiered.select(*modelling.columns, "CompositeScore", "PerformanceCategory")


def minmax_scale(df: DataFrame, columns: Sequence[str], prefix: str = "s_") -> tuple[DataFrame, DataFrame]:
    """(x - min) / (max - min) per column, 0 when max = min, NULL stays NULL.

    Returns the scaled frame and the one-row parameter table (min and max
    per column) so the scaling can be reapplied.
    """
    params = df.agg(*[F.min(c).cast("double").alias(f"min_{c}") for c in columns],
                    *[F.max(c).cast("double").alias(f"max_{c}") for c in columns])
    out = attach_row(df, params)
    for c in columns:
        span = F.col(f"max_{c}") - F.col(f"min_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(
            F.col(c).isNull(), F.lit(None).cast("double")).when(
            span > 0, (F.col(c) - F.col(f"min_{c}")) / span).otherwise(F.lit(0.0)))
    return out.drop(*params.columns), params


def performance_tiers_minmax(modelling: DataFrame) -> DataFrame:
    """Tertiles of the sum of min-max scaled margin and capped turnover."""
    scaled, _ = minmax_scale(modelling, ["ProfitMargin", "StockTurnover"], prefix="_mm_")
    scored = scaled.withColumn("CompositeScore",
                               F.col("_mm_ProfitMargin") + F.col("_mm_StockTurnover"))
    tiered = tertile_tiers(scored, "CompositeScore")
    return tiered.select(*modelling.columns, "CompositeScore", "PerformanceCategory")


def vendor_scorecard(modelling: DataFrame, dimensions=SCORECARD,
                     edges: tuple[float, float] = (33.0, 67.0)) -> DataFrame:
    """Weighted 0-100 score from percentile-ranked KPIs with a score tier.

    Keeps the modelling columns so reports can show the underlying values.
    """
    ranked = percentile_ranks(modelling, {f"_r_{name}": src for name, src, _ in dimensions})
    for name, _, _ in dimensions:
        ranked = ranked.withColumn(name, F.lit(100.0) * F.col(f"_r_{name}"))
    score = None
    for name, _, weight in dimensions:
        term = F.lit(weight) * F.col(name)
        score = term if score is None else score + term
    ranked = ranked.withColumn("VendorScore", score)
    tier = bin_le([F.lit(edges[0]), F.lit(edges[1])], "VendorScore")
    ranked = ranked.withColumn("ScoreTier", F.when(
        F.col("VendorScore").isNotNull(), _tier_label(tier)))
    return ranked.select(*modelling.columns, "VendorScore", "ScoreTier",
                         *[name for name, _, _ in dimensions])


SCORECARD_COLUMNS = ["VendorNumber", "VendorName", "Brand", "Description",
                     "VendorScore", "ScoreTier"] + [n for n, _, _ in SCORECARD]


def scorecard_extremes(scorecard: DataFrame, k: int = 20) -> DataFrame:
    """The k highest and k lowest scored rows with their key values."""
    ties = [F.col(c).asc_nulls_first() for c in
            ("VendorNumber", "Brand", "Description", "VendorName")]
    cols = ["VendorName", "Description", "VendorScore", "ScoreTier",
            "ProfitMargin", "TotalSalesDollars", "StockTurnover", "GrossProfit"]
    parts = []
    for name, first in (("top", F.col("VendorScore").desc_nulls_last()),
                        ("bottom", F.col("VendorScore").asc_nulls_last())):
        top = scorecard.orderBy(first, *ties).limit(k)
        placed = top.withColumn("place", F.row_number().over(Window.orderBy(first, *ties)))
        parts.append(placed.select(F.lit(name).alias("list"),
                                   F.col("place").cast("int").alias("place"), *cols))
    return parts[0].unionByName(parts[1]).orderBy(F.col("list").desc(), "place")


def score_tier_profile(scorecard: DataFrame, dimensions=SCORECARD) -> DataFrame:
    """Row count and mean of each score dimension per score tier."""
    return (scorecard.groupBy("ScoreTier")
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.avg(n).alias(f"mean_{n}") for n, _, _ in dimensions])
            .orderBy("ScoreTier"))


def rule_thresholds(modelling: DataFrame, q: float = 0.25) -> DataFrame:
    """One row: pm and st, the q quantiles of margin and capped turnover."""
    return quantile_row(modelling, {"pm": ("ProfitMargin", q),
                                    "st": ("StockTurnover", q)})


def rule_risk_flags(modelling: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """RiskFlag_Rule = 1 when margin < pm and turnover < st (both strict)."""
    thr = thresholds if thresholds is not None else rule_thresholds(modelling)
    out = attach_row(modelling, thr.select("pm", "st"))
    flag = F.when((F.col("ProfitMargin") < F.col("pm"))
                  & (F.col("StockTurnover") < F.col("st")), 1).otherwise(0)
    return out.withColumn("RiskFlag_Rule", flag.cast("int")).drop("pm", "st")


def standardize(df: DataFrame, columns: Sequence[str], prefix: str = "z_",
                params: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """z = (x - mean) / population std, NULL inputs taken as 0 first.

    When the std is 0 the column is only centred.  Returns the scaled frame
    and the one-row parameter table (``mean_<c>``, ``std_<c>``), which can be
    passed back in to reapply the same scaling to new rows.
    """
    filled = df
    for c in columns:
        filled = filled.withColumn(f"_x_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    if params is None:
        params = filled.agg(*[F.avg(f"_x_{c}").alias(f"mean_{c}") for c in columns],
                            *[F.stddev_pop(f"_x_{c}").alias(f"std_{c}") for c in columns])
    out = attach_row(filled, params)
    for c in columns:
        centred = F.col(f"_x_{c}") - F.col(f"mean_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(
            F.col(f"std_{c}") > 0, centred / F.col(f"std_{c}")).otherwise(centred))
    return out.drop(*params.columns, *[f"_x_{c}" for c in columns]), params


def unstandardize(df: DataFrame, columns: Sequence[str], params: DataFrame,
                  prefix: str = "z_") -> DataFrame:
    """Invert :func:`standardize`: x = z * std + mean (std 0 means z + mean)."""
    out = attach_row(df, params)
    for c in columns:
        std = F.col(f"std_{c}")
        out = out.withColumn(c, F.when(std > 0, F.col(f"{prefix}{c}") * std)
                             .otherwise(F.col(f"{prefix}{c}")) + F.col(f"mean_{c}"))
    return out.drop(*params.columns)
