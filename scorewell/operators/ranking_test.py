"""Whether one model ranks responders better than another beyond chance, on the same rows.

The area under the ROC curve is a mean over positives of the share of negatives ranked below
them, and likewise over negatives. The spread of the two models' differences in these shares
gives the standard error of the difference in area, with no resampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewell import session
from scorewell.operators import metrics


def _right_share() -> Column:
    """Share of the other label's rows against which a row at this probability is ranked rightly, ties half."""
    above = (F.col("neg_below") + F.col("neg") / 2) / F.nullif(F.col("total_neg"), F.lit(0))
    below = 1 - (F.col("pos_below") + F.col("pos") / 2) / F.nullif(F.col("total_pos"), F.lit(0))
    return F.when(F.col("label") == 1, above).otherwise(below)


def ranking_difference(pairs: DataFrame) -> DataFrame:
    """Compare two rankings per model: `pairs` has model_id, label (0 or 1), probability and baseline.

    Returns model_id, positives, negatives, roc_auc, baseline_roc_auc, standard_error and z. What a
    missing label or a zero divisor leaves undefined is null. Models without rows have no row.
    """
    pairs = session.materialize(
        pairs.groupBy("model_id", "label", "probability", "baseline").agg(F.count(F.lit(1)).alias("cnt")), "ranked-pairs"
    )
    label_counts = [F.when(F.col("label") == y, F.col("cnt")).otherwise(0).alias(name) for y, name in ((1, "pos"), (0, "neg"))]
    shares = pairs
    for column in ("probability", "baseline"):
        counts = pairs.select("model_id", F.col(column).alias("p"), "cnt", *label_counts)
        ranked = metrics.cumulative_by_probability(counts, ["model_id"]).drop("cnt").withColumnRenamed("p", column)
        shares = shares.join(ranked, ["model_id", column]).withColumn(f"{column}_share", _right_share()).drop(
            *[c for c in ranked.columns if c not in pairs.columns]
        )
    shares = shares.withColumn("d", F.col("probability_share") - F.col("baseline_share"))
    n = F.sum("cnt")
    # Equal differences have no spread, whatever rounding leaves of their squares.
    squares = F.greatest(F.sum(F.col("cnt") * F.col("d") ** 2) - F.sum(F.col("cnt") * F.col("d")) ** 2 / n, F.lit(0.0))
    sides = shares.groupBy("model_id", "label").agg(
        n.alias("n"),
        (F.sum(F.col("cnt") * F.col("probability_share")) / n).alias("area"),
        (F.sum(F.col("cnt") * F.col("baseline_share")) / n).alias("baseline_area"),
        F.when(n > 1, F.when(F.min("d") == F.max("d"), 0.0).otherwise(squares / (n - 1)) / n).alias("variance"),
    )

    def of(label: int, column: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col(column)))

    return (
        sides.groupBy("model_id")
        .agg(
            F.coalesce(of(1, "n"), F.lit(0)).alias("positives"),
            F.coalesce(of(0, "n"), F.lit(0)).alias("negatives"),
            of(1, "area").alias("roc_auc"),
            of(1, "baseline_area").alias("baseline_roc_auc"),
            F.sqrt(of(1, "variance") + of(0, "variance")).alias("standard_error"),
        )
        .withColumn("z", (F.col("roc_auc") - F.col("baseline_roc_auc")) / F.nullif(F.col("standard_error"), F.lit(0.0)))
    )
