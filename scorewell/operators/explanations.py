"""Per-row reason codes: how much each feature moved a row's margin.

Path attribution for tree ensembles: every node gets an expected value, the mean leaf
value below it weighted by how many scored rows reach each leaf. Walking a row down a
tree, each split moves the expected value from the node to the child taken, and that
change is credited to the split's feature. Per tree, the credits depend only on the
path end reached, so they are constants: the row's credit for a feature is a sum of
array lookups indexed by the path end of each tree. For every row,

    prediction_margin = bias + sum of its feature contributions,

where bias is the base margin plus each tree's root expected value.

Two passes: one aggregation counts rows per path end (bounded by the model's size and
collected), then one projection computes every row's contributions; no row-level shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell import config
from scorewell.functions import trees
from scorewell.functions.trees import TreeModel
from scorewell.operators import scoring


def _expected_values(tree: dict, ends: list, counts: dict[int, int]) -> tuple[float, dict[int, dict[str, float]]]:
    """Root expected value and, per path end, the credit of each feature on its path."""
    weight: dict[int | None, float] = {}
    total: dict[int | None, float] = {}
    leaf_value = {}
    for i, (leaf_id, trail) in enumerate(ends):
        node = tree.get(leaf_id) if leaf_id is not None else None
        value = node.leaf_value if node is not None and node.leaf_value is not None else 0.0
        leaf_value[i] = value
        w = float(counts.get(i, 0))
        for split_id, _, _ in trail:
            weight[split_id] = weight.get(split_id, 0.0) + w
            total[split_id] = total.get(split_id, 0.0) + w * value

    # Unweighted fallback for parts of a tree no row reaches.
    plain_sum: dict[int, float] = {}
    plain_n: dict[int, int] = {}
    for i, (_, trail) in enumerate(ends):
        for split_id, _, _ in trail:
            plain_sum[split_id] = plain_sum.get(split_id, 0.0) + leaf_value[i]
            plain_n[split_id] = plain_n.get(split_id, 0) + 1

    def expected(split_id: int) -> float:
        if weight.get(split_id, 0.0) > 0:
            return total[split_id] / weight[split_id]
        return plain_sum[split_id] / plain_n[split_id]

    root = expected(0) if ends and ends[0][1] else (leaf_value[0] if ends else 0.0)
    credits: dict[int, dict[str, float]] = {}
    for i, (_, trail) in enumerate(ends):
        c: dict[str, float] = {}
        for k, (split_id, _, _) in enumerate(trail):
            after = expected(trail[k + 1][0]) if k + 1 < len(trail) else leaf_value[i]
            feature = tree[split_id].feature or "(missing feature)"
            c[feature] = c.get(feature, 0.0) + after - expected(split_id)
        credits[i] = c
    return root, credits


def explain(
    features: DataFrame, model: TreeModel, top: int = 3, key: str = config.KEY, keep: list[str] | None = None
) -> DataFrame:
    """Per row: margin, bias, a map of feature contributions and the `top` reason codes.

    Reason codes are the features with the largest positive contributions (they pushed
    the row towards responding), in decreasing order.
    """
    from scorewell.operators.model_tables import walk_counts

    walk, ends = walk_counts(features, model)
    counts: dict[int, dict[int, int]] = {}
    for r in walk.groupBy("tree_id", "end").agg(F.sum("rows").alias("rows")).collect():
        counts.setdefault(int(r["tree_id"]), {})[int(r["end"])] = int(r["rows"])

    bias = model.base_margin
    per_feature: dict[str, list[str]] = {}
    end_cols = {}
    for t in model.tree_ids:
        root, credits = _expected_values(model.trees[t], ends[t], counts.get(t, {}))
        bias += root
        end_cols[t] = f"__end{t}"
        feats_here = sorted({f for c in credits.values() for f in c})
        for f in feats_here:
            values = ", ".join(trees.double_literal(credits[i].get(f, 0.0)) for i in range(len(ends[t])))
            per_feature.setdefault(f, []).append(f"element_at(array({values}), {end_cols[t]} + 1)")

    scored = scoring.score_dataframe(features, model)
    walked2, _, codes = scoring.leaf_columns(scored, model)
    keep = list(keep or [])
    with_ends = walked2.select(
        key,
        *keep,
        "prediction_margin",
        *[scoring.unpack_walk(F.col(name))[0].alias(end_cols[t]) for name, t, _ in codes],
    )
    names = sorted(per_feature)
    contrib = {f: F.expr(" + ".join(per_feature[f])) for f in names}
    pairs = F.array(*[F.struct(contrib[f].alias("value"), F.lit(f).alias("feature")) for f in names])
    out = with_ends.select(
        key,
        *keep,
        "prediction_margin",
        F.lit(bias).alias("bias"),
        F.map_from_arrays(F.array(*[F.lit(f) for f in names]), F.array(*[contrib[f] for f in names])).alias("contributions"),
        F.sort_array(pairs, asc=False).alias("__ranked"),
    )
    reasons = []
    for k in range(top):
        item = F.col("__ranked").getItem(k)
        positive = item.getField("value") > F.lit(0.0)
        reasons += [
            F.when(positive, item.getField("feature")).alias(f"reason_{k + 1}"),
            F.when(positive, item.getField("value")).alias(f"contribution_{k + 1}"),
        ]
    return out.select(key, *keep, "prediction_margin", "bias", "contributions", *reasons)
