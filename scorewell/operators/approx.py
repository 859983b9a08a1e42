"""Bounded-error estimates for very large scored tables.

Each is one aggregation with fixed-size sketches or histograms, so memory does not
grow with the data: `percentile_approx` for quantiles, HyperLogLog++ for distinct
counts, and probability quantiles per class for AUC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell import config
from scorewell.operators.profiling import month_start
from scorewell.operators.validation import checked_label

DEFAULT_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(
    scored: DataFrame, column: str = "probability", quantiles: list[float] | None = None, rank_error: float = 0.001
) -> DataFrame:
    """Quantiles of `column` whose rank lies within `rank_error * n` of the exact rank.

    `percentile_approx` with accuracy A guarantees a rank error of at most n / A; A is set
    ten times tighter than asked.
    """
    quantiles = quantiles or DEFAULT_QUANTILES
    accuracy = int(10 / rank_error)
    values = scored.agg(F.percentile_approx(F.col(column), list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("value").alias("probability_value")
    )


def approx_distinct_by_month(raw: DataFrame, date: str = config.DATE, key: str = config.KEY, rsd: float = 0.01) -> DataFrame:
    """Per campaign month: exact rows and a HyperLogLog++ estimate of distinct customers."""
    dated = raw.where(F.col(date).isNotNull())
    out = dated.groupBy(month_start(F.col(date)).alias("campaign_month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(key), rsd).alias("customers_estimate"),
    )
    return out.select("campaign_month_start", "rows", F.greatest(F.col("customers_estimate"), F.lit(1)).cast("long").alias("customers_estimate"))


def binned_auc(scored: DataFrame, label: str = config.LABEL, bins: int = 1000) -> DataFrame:
    """ROC AUC from `bins` approximate quantiles of the probability per class, however crowded they are.

    Each quantile stands for an equal share of its class, so the estimate is off by about 1 / bins.
    """
    y = checked_label(F.col(label))
    middles = F.array(*[F.lit((k + 0.5) / bins) for k in range(bins)])
    p = F.col("p")

    def quantiles(of: int):
        return F.percentile_approx(F.when(F.col("y") == of, p), middles, 20 * bins)

    sketch = scored.select(F.col("probability").alias("p"), y.alias("y")).agg(
        F.count_if(F.col("y") == 1).alias("positives"),
        F.count_if(F.col("y") == 0).alias("negatives"),
        quantiles(1).alias("pos"),
        quantiles(0).alias("neg"),
    )
    # Share of negative quantiles below each positive one, equal values counting half.
    ahead = F.transform(
        "pos",
        lambda own: F.size(F.filter("neg", lambda other: other < own)) + 0.5 * F.size(F.filter("neg", lambda other: other == own)),
    )
    total = F.aggregate(ahead, F.lit(0.0), lambda done, x: done + x)
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sketch.select("positives", "negatives", F.when(both, total / float(bins * bins)).alias("roc_auc_estimate"))
