"""Score customer rows with a binary-logistic tree ensemble held as a node table.

The registry row and node table of one model are read with the model id pushed down
to the scan and collected (a model is small: trees x nodes). The trees are compiled into column expressions, so scoring is a
pure projection: it keeps every row and column, adds four columns, and never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell import config
from scorewell.functions import cleaning, trees
from scorewell.functions.trees import Node, TreeModel
from scorewell.operators.validation import require_columns


def production_model_id(registry: DataFrame, stage: str = config.STAGE_PRODUCTION) -> int:
    """The id of the one registry model in `stage`."""
    rows = registry.where(F.col("stage") == stage).select("model_id").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"Expected exactly one model in stage {stage!r}, found {len(rows) or 'none'}")
    return int(rows[0]["model_id"])


def models_in_stages(registry: DataFrame, stages: list[str]) -> list[int]:
    """Ids of registry models in any of `stages`, in id order (the registry is small)."""
    rows = registry.where(F.col("stage").isin(stages)).select("model_id").distinct().collect()
    return sorted(int(r["model_id"]) for r in rows)


def load_model(registry: DataFrame, nodes: DataFrame, model_id: int | None = None) -> TreeModel:
    """Read one model's registry row and node table; default is the production model.

    The registry is small and read once; the node table is read with the model id pushed
    down to the scan.
    """
    wanted = F.col("stage") == config.STAGE_PRODUCTION if model_id is None else F.col("model_id") == F.lit(model_id)
    reg = registry.where(wanted).collect()
    if len(reg) != 1:
        what = f"model {model_id}" if model_id is not None else f"a single {config.STAGE_PRODUCTION} model"
        raise ValueError(f"Expected {what} in the model registry, found {len(reg)} rows")
    r = reg[0].asDict()
    model_id = int(r["model_id"])
    cols = ["tree_id", "node_id", "feature", "threshold", "left_id", "right_id", "leaf_value"]
    node_rows = nodes.where(F.col("model_id") == F.lit(model_id)).select(*cols).collect()
    model = TreeModel(
        model_id=model_id,
        base_score=float(r["base_score"]),
        feature_names=list(r.get("feature_names") or []),
        name=r.get("model_name"),
        version=r.get("model_version"),
        model_type=r.get("model_type"),
        n_trees=r.get("n_trees"),
    )
    for row in sorted(node_rows, key=lambda x: (x["tree_id"], x["node_id"])):
        node = Node(
            tree_id=int(row["tree_id"]),
            node_id=int(row["node_id"]),
            feature=row["feature"],
            threshold=None if row["threshold"] is None else float(row["threshold"]),
            left_id=None if row["left_id"] is None else int(row["left_id"]),
            right_id=None if row["right_id"] is None else int(row["right_id"]),
            leaf_value=None if row["leaf_value"] is None else float(row["leaf_value"]),
        )
        # Rows repeating a (tree, node) key are copies; the first one stands.
        model.trees.setdefault(node.tree_id, {}).setdefault(node.node_id, node)
    return model


def require_model_features(df: DataFrame, model: TreeModel) -> None:
    """Fail naming every model feature (listed or split on) that `df` lacks."""
    needed = list(model.feature_names) + sorted(model.split_features() - set(model.feature_names))
    require_columns(df, needed, what=f"model {model.model_id} feature")


def _feature_columns(df: DataFrame, model: TreeModel) -> tuple[DataFrame, dict[str, str], list[str]]:
    """Double-typed views of the model's features: non-double inputs get a temporary coerced column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(dict.fromkeys(list(model.feature_names) + sorted(model.split_features())))
    columns: dict[str, str] = {}
    temps: dict[str, Column] = {}
    for i, name in enumerate(names):
        dt = types.get(name)
        if dt is None:
            continue
        if isinstance(dt, T.DoubleType):
            columns[name] = trees.quote(name)
        else:
            temp = f"__scorewell_f{i}"
            temps[temp] = cleaning.as_double(F.col(trees.quote(name)), dt)
            columns[name] = trees.quote(temp)
    return (df.withColumns(temps) if temps else df), columns, list(temps)


# Upper bound on partitions for the no-shuffle `coalesce` that separates the per-tree
# columns from their sum; it is far above any real partition count, so no data moves.
_KEEP_PARTITIONS = 1 << 30


def tree_columns(
    df: DataFrame, model: TreeModel, prefix: str, wrap: Callable[[str, int], str] | None = None
) -> tuple[DataFrame, list[str], list[str]]:
    """Add each tree's leaf value as a column: the frame, the tree columns in order, and temporary columns.

    Each tree becomes its own column, so Spark compiles it into its own small method
    (JIT-friendly, cheap to compile) instead of one oversized expression. A `coalesce`
    to more partitions than exist moves no data but keeps the optimizer from folding the
    tree columns into what is computed from them. `wrap` may change a tree's SQL.
    """
    df, columns, temps = _feature_columns(df, model)
    names = [f"{prefix}{i}" for i in range(len(model.tree_ids))]
    tree_sql = [trees.tree_value_sql(model.trees[t], columns) for t in model.tree_ids]
    if wrap:
        tree_sql = [wrap(sql, i) for i, sql in enumerate(tree_sql)]
    # One call hands all tree expressions to Spark's parser at once.
    staged = df.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in zip(names, tree_sql, strict=True)]) if names else df
    if names and not staged.isStreaming:
        staged = staged.coalesce(_KEEP_PARTITIONS)
    return staged, names, temps


def margin_sum(model: TreeModel, tree_values: list[str]) -> Column:
    """The base margin plus the tree columns, in tree order."""
    total = F.expr(trees.double_literal(model.base_margin))
    for c in tree_values:
        total = total + F.col(c)
    return total


def margin_column(df: DataFrame, model: TreeModel, name: str = "prediction_margin") -> tuple[DataFrame, list[str]]:
    """Add the ensemble margin as `name`; returns the frame and the temporary columns to drop."""
    staged, values, temps = tree_columns(df, model, "__scorewell_t")
    return staged.withColumn(name, margin_sum(model, values)), temps + values


def probability_from_margin(margin: Column) -> Column:
    """Logistic function of the margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_from_probability(p: Column) -> Column:
    """100 + 899 p rounded half to even, limited to 100..999."""
    raw = F.rint(F.lit(config.SCORE_OFFSET) + F.lit(config.SCORE_SPAN) * p)
    capped = F.when(raw > F.lit(float(config.SCORE_MAX)), F.lit(float(config.SCORE_MAX))).when(
        raw < F.lit(float(config.SCORE_MIN)), F.lit(float(config.SCORE_MIN))
    ).otherwise(raw)
    return capped.cast("long")


def score_dataframe(
    df: DataFrame,
    model: TreeModel,
    threshold: float | Column = config.DEFAULT_THRESHOLD,
    check_features: bool = True,
) -> DataFrame:
    """Add or replace prediction_margin, probability, prediction and score on every row.

    All input rows and columns are kept; unparseable feature values count as missing for
    scoring only, the output keeps the originals.
    """
    if check_features:
        require_model_features(df, model)
    existing = [c for c in df.columns if c in config.SCORE_COLUMNS]
    if existing:
        df = df.drop(*existing)
    df, temps = margin_column(df, model)
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    df = df.drop(*temps)
    df = df.withColumn("probability", probability_from_margin(F.col("prediction_margin")))
    return df.withColumns(
        {
            "prediction": (F.col("probability") >= thr).cast("long"),
            "score": score_from_probability(F.col("probability")),
        }
    )


def score_by_model(df: DataFrame, models: list[TreeModel]) -> DataFrame:
    """Add prediction_margin, probability and score from the model that each row's `model_id` names.

    All models are evaluated in one pass over the rows, each only where it is asked for.
    """
    df = df.drop(*config.SCORE_COLUMNS)
    margins = []
    for i, model in enumerate(models):
        require_model_features(df, model)
        asked = F.col("model_id") == F.lit(model.model_id)
        df, values, temps = tree_columns(
            df, model, f"__scorewell_m{i}_t", lambda sql, _, wanted=model.model_id: f"if(model_id = {wanted}, {sql}, NULL)"
        )
        margins.append(f"__scorewell_m{i}")
        df = df.withColumn(margins[-1], F.when(asked, margin_sum(model, values))).drop(*temps, *values)
    df = df.withColumn("prediction_margin", F.coalesce(*margins)).drop(*margins)
    df = df.withColumn("probability", probability_from_margin(F.col("prediction_margin")))
    return df.withColumn("score", score_from_probability(F.col("probability")))


# Path-end codes pack (end, missing mask) into one long; a mask covers MASK_BITS levels of a tree.
MASK_BITS = 31


def leaf_columns(df: DataFrame, model: TreeModel, with_missing_mask: bool = False):
    """Per row, packed code columns per tree: the path end reached and, optionally, its missing masks.

    Returns `(frame with bigint code columns, ends, codes)`. `ends[tree_id][end]` is
    `(leaf_node_id or None, path splits)`; `codes` lists (column, tree_id, level), where level
    is the first tree level that the column's mask covers, so a tree deeper than MASK_BITS has
    several columns. A code is `end << MASK_BITS | mask`; `unpack_walk` splits it again. One
    column per tree lets Spark compile each tree as its own small method; consumers that explode
    the codes read the columns directly, so the per-tree expressions are never merged back.
    """
    df, columns, temps = _feature_columns(df, model)
    codes, ends, listed = {}, {}, []
    for t in model.tree_ids:
        sql, ends[t] = trees.tree_terminal_sql(model.trees[t], columns)
        depth = max(len(trail) for _, trail in ends[t]) if with_missing_mask else 0
        for level in range(0, max(1, depth), MASK_BITS):
            code = f"shiftleft(CAST({sql} AS BIGINT), {MASK_BITS})"
            if with_missing_mask:
                code = f"({code} | ({trees.tree_missing_mask_sql(model.trees[t], columns, level, MASK_BITS)}))"
            name = f"__walk{len(listed)}"
            codes[name] = code
            listed.append((name, t, level))
    out = df.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in codes.items()]) if codes else df
    return out.drop(*temps), ends, listed


def unpack_walk(code) -> tuple:
    """(end, mask) columns of a packed path-end code column."""
    return F.shiftright(code, MASK_BITS).cast("int"), code.bitwiseAND(F.lit((1 << MASK_BITS) - 1))


def score_models_long(df: DataFrame, models: list[TreeModel], keep: list[str], threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Score every row with each model in one projection, then emit one row per (row, model).

    Columns: keep + model_id + the four score columns + `agrees_with_first`, whether the
    model's prediction equals the first model's for the same input row. Scoring all
    models in one pass means the input is read once however many models there are.
    """
    for m in models:
        require_model_features(df, m)
    work = df
    margins = []
    for i, m in enumerate(models):
        work, temps = margin_column(work, m, name=f"__margin{i}")
        work = work.drop(*temps)
        margins.append(f"__margin{i}")
    thr = F.lit(float(threshold))
    first_pred = (probability_from_margin(F.col(margins[0])) >= thr).cast("long")
    rows = []
    for i, m in enumerate(models):
        p = probability_from_margin(F.col(margins[i]))
        pred = (p >= thr).cast("long")
        rows.append(
            F.struct(
                F.lit(m.model_id).cast("long").alias("model_id"),
                F.col(margins[i]).alias("prediction_margin"),
                p.alias("probability"),
                pred.alias("prediction"),
                score_from_probability(p).alias("score"),
                (pred == first_pred).alias("agrees_with_first"),
            )
        )
    return work.select(*keep, F.inline(F.array(*rows)))
