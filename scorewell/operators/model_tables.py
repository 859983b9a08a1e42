"""Reports on a tree model and on how scored rows travel through it.

Row-level reports (leaf occupancy, split routing, tree contributions) compute, per row
and tree, the path end reached and a missing-value mask as native expressions, then
explode the (tree, end, mask) triples and count them. The partial aggregation sits in
the same stage as the explode, so only one small row per (tree, end, mask) and task is
shuffled, never 100 rows per input row. The counts are then joined with small tables
derived from the model (its leaves and paths, bounded by the model's size).

Model-table reports (split counts, validation) read only the registry and node tables.
"""

from __future__ import annotations

import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.functions.trees import TreeModel
from scorewell.operators import scoring


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def walk_counts(features: DataFrame, model: TreeModel, with_missing_mask: bool = False) -> tuple[DataFrame, dict]:
    """Rows per (tree_id, level, end, mask) over all input rows, and the model's path ends.

    `level` is the first tree level that the mask covers; every row counts once per tree and level.
    """
    walked, ends, listed = scoring.leaf_columns(features, model, with_missing_mask)
    tree_ids, levels = (F.array(*[F.lit(code[k]) for code in listed]) for k in (1, 2))
    exploded = walked.select(F.posexplode(F.array(*[F.col(name) for name, _, _ in listed])).alias("pos", "code"))
    counts = exploded.groupBy("pos", "code").agg(F.count(F.lit(1)).alias("rows"))
    end, mask = scoring.unpack_walk(F.col("code"))
    at = F.col("pos") + 1
    return counts.select(
        F.element_at(tree_ids, at).alias("tree_id"),
        F.element_at(levels, at).alias("level"),
        end.alias("end"),
        mask.alias("mask"),
        "rows",
    ), ends


def _ends_frame(spark: SparkSession, model: TreeModel, ends: dict) -> DataFrame:
    rows = []
    for t, tree_ends in ends.items():
        for i, (leaf_id, _) in enumerate(tree_ends):
            value = None
            if leaf_id is not None:
                value = model.trees[t][leaf_id].leaf_value
            rows.append((t, i, leaf_id, 0.0 if value is None else float(value)))
    return spark.createDataFrame(rows, "tree_id int, end int, leaf_id int, value double")


def _leaves_frame(spark: SparkSession, model: TreeModel) -> DataFrame:
    rows = [
        (t, n.node_id, float(n.leaf_value))
        for t in model.tree_ids
        for n in model.trees[t].values()
        if n.leaf_value is not None
    ]
    return spark.createDataFrame(rows, "tree_id int, node_id int, leaf_value double")


def leaf_occupancy(features: DataFrame, model: TreeModel) -> DataFrame:
    """Rows ending at each leaf of each tree (0 for leaves no row reaches)."""
    spark = _spark(features)
    counts, ends = walk_counts(features, model)
    per_end = counts.groupBy("tree_id", "end").agg(F.sum("rows").alias("rows"))
    ends_df = F.broadcast(_ends_frame(spark, model, ends))
    per_leaf = (
        per_end.join(ends_df, ["tree_id", "end"])
        .where(F.col("leaf_id").isNotNull())
        .groupBy("tree_id", F.col("leaf_id").alias("node_id"))
        .agg(F.sum("rows").alias("rows"))
    )
    leaves = _leaves_frame(spark, model)
    out = leaves.join(per_leaf, ["tree_id", "node_id"], "left")
    return out.select("tree_id", "node_id", "leaf_value", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def tree_contribution_summary(features: DataFrame, model: TreeModel) -> DataFrame:
    """Per tree: mean leaf value over rows, range and number of leaves reached."""
    spark = _spark(features)
    counts, ends = walk_counts(features, model)
    per_end = counts.groupBy("tree_id", "end").agg(F.sum("rows").alias("rows"))
    ends_df = F.broadcast(_ends_frame(spark, model, ends))
    joined = per_end.join(ends_df, ["tree_id", "end"])
    out = joined.groupBy("tree_id").agg(
        F.try_divide(F.sum(F.col("value") * F.col("rows").cast("double")), F.sum("rows").cast("double")).alias(
            "mean_leaf_value"
        ),
        F.min(F.when(F.col("leaf_id").isNotNull(), F.col("value"))).alias("min_leaf_value"),
        F.max(F.when(F.col("leaf_id").isNotNull(), F.col("value"))).alias("max_leaf_value"),
        F.count_distinct(F.col("leaf_id")).alias("leaves_reached"),
    )
    return out.select("tree_id", "mean_leaf_value", "min_leaf_value", "max_leaf_value", F.col("leaves_reached").cast("long"))


def node_missing_routing(features: DataFrame, model: TreeModel) -> DataFrame:
    """Per split node: rows that reach it, go left, go right, and go right for a missing value."""
    spark = _spark(features)
    counts, ends = walk_counts(features, model, with_missing_mask=True)
    steps = [
        (t, i, split_id, depth, left)
        for t, tree_ends in ends.items()
        for i, (_, trail) in enumerate(tree_ends)
        for split_id, depth, left in trail
    ]
    steps_df = F.broadcast(
        spark.createDataFrame(steps, "tree_id int, end int, node_id int, depth int, went_left boolean")
    )
    joined = counts.join(steps_df, ["tree_id", "end"])
    covered = (F.col("depth") >= F.col("level")) & (F.col("depth") < F.col("level") + scoring.MASK_BITS)
    missing_bit = F.expr("shiftright(mask, depth - level) & 1L") == 1
    joined = joined.where(covered)
    per_split = joined.groupBy("tree_id", "node_id").agg(
        F.sum("rows").alias("visits"),
        F.sum(F.when(F.col("went_left"), F.col("rows")).otherwise(0)).alias("went_left"),
        F.sum(F.when(~F.col("went_left"), F.col("rows")).otherwise(0)).alias("went_right"),
        F.sum(F.when(~F.col("went_left") & missing_bit, F.col("rows")).otherwise(0)).alias("missing"),
    )
    splits = spark.createDataFrame(
        [
            (t, n.node_id, n.feature, n.threshold)
            for t in model.tree_ids
            for n in model.trees[t].values()
            if n.is_split
        ],
        "tree_id int, node_id int, feature string, threshold double",
    )
    out = splits.join(per_split, ["tree_id", "node_id"], "left")
    return out.select(
        "tree_id",
        "node_id",
        "feature",
        "threshold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("visits", "went_left", "went_right", "missing")],
    )


def model_split_counts(registry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per model and feature: split nodes, trees using it and threshold range; names matched exactly."""
    listed = (
        registry.select("model_id", F.explode("feature_names").alias("feature"))
        .distinct()
        .withColumn("in_feature_names", F.lit(True))
    )
    used = (
        nodes.where(F.col("feature").isNotNull())
        .dropDuplicates(["model_id", "tree_id", "node_id"])
        .groupBy("model_id", "feature")
        .agg(
            F.count(F.lit(1)).alias("splits"),
            F.count_distinct("tree_id").alias("trees_using"),
            F.min("threshold").alias("min_threshold"),
            F.max("threshold").alias("max_threshold"),
        )
    )
    out = listed.join(used, ["model_id", "feature"], "full")
    return out.select(
        F.col("model_id").cast("long"),
        "feature",
        F.coalesce(F.col("splits"), F.lit(0)).cast("long").alias("splits"),
        F.coalesce(F.col("trees_using"), F.lit(0)).cast("long").alias("trees_using"),
        "min_threshold",
        "max_threshold",
        F.coalesce(F.col("in_feature_names"), F.lit(False)).alias("in_feature_names"),
    )


# The per-tree check below runs in Python workers; ship it by value so workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREE_CHECK_SCHEMA = (
    "model_id long, tree_id int, nodes long, leaves long, problems long, depth int, has_root boolean"
)


def _check_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Count the nodes of one tree that break a rule (a tree is small: bounded by the model)."""
    columns = ["node_id", "feature", "threshold", "left_id", "right_id", "leaf_value", "feature_listed"]
    table = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    nodes: dict[int, tuple] = {}
    bad = set()
    for node_id, *node in table.itertuples(index=False, name=None):
        if node_id in nodes:
            bad.add(node_id)
        nodes.setdefault(node_id, tuple(node))
    children = {n: {int(c) for c in node[2:4] if c is not None} for n, node in nodes.items()}
    parents = Counter(c for kids in children.values() for c in kids)
    for n, (feature, threshold, left, right, value, listed) in nodes.items():
        if children[n]:
            whole = None not in (feature, threshold, left, right) and value is None and listed
            sound = whole and all(c in nodes and c != n for c in children[n])
        else:
            sound = value is not None and feature is None and threshold is None
        if not sound or n != 0 and parents[n] != 1:
            bad.add(n)
    # Taking away nodes without children again and again leaves cycles and what leads into
    # them; doing the same from the other end leaves the nodes that are their own ancestors.
    left_over = set(nodes)
    while ends := {n for n in left_over if not children[n] & left_over}:
        left_over -= ends
    while starts := left_over - {c for n in left_over for c in children[n]}:
        left_over -= starts
    bad |= {n for n in left_over if _own_ancestor(n, children, left_over)}
    problems = len(bad) + (0 not in nodes)
    depth, level = 0, {0}
    while not problems and (level := {c for n in level for c in children[n]}):
        depth += 1
    row = {
        "model_id": int(pdf["model_id"].iloc[0]),
        "tree_id": int(pdf["tree_id"].iloc[0]),
        "nodes": len(pdf),
        "leaves": int(pdf["leaf_value"].notna().sum()),
        "problems": problems,
        "depth": None if problems else depth,
        "has_root": 0 in nodes,
    }
    return pd.DataFrame([row]).astype({"depth": "Int32"})


def _own_ancestor(node: int, children: dict[int, set[int]], within: set[int]) -> bool:
    """Whether a path leads from the node back to it."""
    seen, open_nodes = set(), [node]
    while open_nodes:
        for child in children[open_nodes.pop()] & within:
            if child == node:
                return True
            if child not in seen:
                seen.add(child)
                open_nodes.append(child)
    return False


def validate_model_table(registry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per model id in the registry or node table: shape checks and agreement with the registry.

    Rules: node 0 exists; (model, tree, node) is unique; a split has a listed feature, a
    threshold, two distinct child ids of its tree and no leaf value; a leaf has a value
    and nothing else; every node but node 0 has exactly one parent; no cycles.
    Each tree is checked in one pandas group (a tree is bounded by the model's size).
    """
    listed = registry.select("model_id", F.explode("feature_names").alias("feature")).distinct().withColumn(
        "feature_listed", F.lit(True)
    )
    tagged = nodes.join(F.broadcast(listed), ["model_id", "feature"], "left").withColumn(
        "feature_listed", F.coalesce(F.col("feature_listed"), F.lit(False))
    )
    per_tree = tagged.groupBy("model_id", "tree_id").applyInPandas(_check_tree, _TREE_CHECK_SCHEMA)
    per_model = per_tree.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("trees"),
        F.sum("nodes").alias("nodes"),
        F.sum("leaves").alias("leaves"),
        F.sum("problems").alias("problems"),
        F.max("depth").alias("max_depth"),
    )
    reg = registry.select("model_id", F.col("n_trees").cast("long").alias("n_trees"), F.lit(True).alias("registered"))
    out = reg.join(per_model, "model_id", "full")
    problems = F.coalesce(F.col("problems"), F.lit(0)).cast("long")
    trees = F.coalesce(F.col("trees"), F.lit(0)).cast("long")
    match = F.coalesce(F.col("registered"), F.lit(False)) & (trees == F.col("n_trees"))
    match = F.coalesce(match, F.lit(False))
    return out.select(
        F.col("model_id").cast("long"),
        trees.alias("trees"),
        F.coalesce(F.col("nodes"), F.lit(0)).cast("long").alias("nodes"),
        F.coalesce(F.col("leaves"), F.lit(0)).cast("long").alias("leaves"),
        F.when(problems == 0, F.col("max_depth")).cast("int").alias("max_depth"),
        problems.alias("problems"),
        match.alias("registry_match"),
        ((problems == 0) & match).alias("valid"),
    )
