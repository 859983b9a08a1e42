"""Turn a tree-ensemble node table into native Spark SQL expressions.

A model is small, bounded data (trees x nodes), so it is collected once and compiled
into one nested `if(x < t, left, right)` expression per tree. Rows are then scored by
generated JVM code: no Python runs per row and no shuffle is needed.

Routing rule: a row goes left when its feature value is present and strictly below the
threshold, compared as doubles; null and NaN go right. Writing every split as
`x < t` with the left child first gives exactly that, because `NULL < t` is null and
`NaN < t` is false in Spark, and both take the right branch.

Defects in a node table (a missing child, a split without a feature, a leaf without a
value, a cycle) never raise here: a split whose feature or threshold is null sends rows
right, and a walk that reaches no valid leaf contributes 0.0. `validate_model_table`
reports such defects before a model is trusted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Node:
    tree_id: int
    node_id: int
    feature: str | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    leaf_value: float | None

    @property
    def is_split(self) -> bool:
        return self.left_id is not None or self.right_id is not None or self.feature is not None

    @property
    def is_leaf(self) -> bool:
        return not self.is_split


@dataclass
class TreeModel:
    """A binary-logistic tree ensemble: base score plus trees of nodes."""

    model_id: int
    base_score: float
    feature_names: list[str]
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)
    name: str | None = None
    version: str | None = None
    model_type: str | None = None
    n_trees: int | None = None

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.trees)

    @property
    def base_margin(self) -> float:
        b = float(self.base_score)
        return math.log(b / (1.0 - b))

    def split_features(self) -> set[str]:
        return {n.feature for t in self.trees.values() for n in t.values() if n.feature is not None}


def double_literal(x: float) -> str:
    """A Spark SQL double literal that round-trips exactly."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(x)
    if text.startswith("-"):
        return f"(-{text[1:]}D)"
    return f"{text}D"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _walk(tree: dict[int, Node], node_id: int | None, depth: int, on_leaf, on_split, path: frozenset) -> str:
    node = tree.get(node_id) if node_id is not None else None
    if node is None or node_id in path:
        return on_leaf(None)
    if node.is_leaf:
        return on_leaf(node)
    path = path | {node_id}
    left = _walk(tree, node.left_id, depth + 1, on_leaf, on_split, path)
    right = _walk(tree, node.right_id, depth + 1, on_leaf, on_split, path)
    return on_split(node, depth, left, right)


def _condition(node: Node, columns: dict[str, str]) -> str | None:
    if node.feature is None or node.threshold is None:
        return None
    return f"{columns.get(node.feature, quote(node.feature))} < {double_literal(node.threshold)}"


def _case(cond: str | None, left: str, right: str) -> str:
    if cond is None:
        return right
    if left == right:
        return left
    return f"if({cond}, {left}, {right})"


def tree_value_sql(tree: dict[int, Node], columns: dict[str, str] | None = None) -> str:
    """Leaf value reached by a row in one tree."""
    columns = columns or {}

    def leaf(node: Node | None) -> str:
        value = node.leaf_value if node is not None and node.leaf_value is not None else 0.0
        return double_literal(value)

    def split(node: Node, depth: int, left: str, right: str) -> str:
        return _case(_condition(node, columns), left, right)

    return _walk(tree, 0, 0, leaf, split, frozenset())


def tree_terminal_sql(tree: dict[int, Node], columns: dict[str, str] | None = None):
    """Index of the path end a row reaches in one tree, and what each index means.

    Returns `(sql, ends)`, where `ends[i] = (leaf_node_id or None, [(split_id, depth, went_left), ...])`
    describes the i-th path end in walk order. A broken walk ends at a `None` leaf.
    """
    columns = columns or {}
    ends: list[tuple[int | None, list[tuple[int, int, bool]]]] = []

    def visit(node_id, depth, trail, seen) -> str:
        node = tree.get(node_id) if node_id is not None else None
        if node is None or node_id in seen or node.is_leaf:
            ends.append((node.node_id if node is not None and node.is_leaf and node_id not in seen else None, trail))
            return str(len(ends) - 1)
        seen = seen | {node_id}
        cond = _condition(node, columns)
        if cond is None:
            return visit(node.right_id, depth + 1, trail + [(node_id, depth, False)], seen)
        left = visit(node.left_id, depth + 1, trail + [(node_id, depth, True)], seen)
        right = visit(node.right_id, depth + 1, trail + [(node_id, depth, False)], seen)
        return f"if({cond}, {left}, {right})"

    sql = visit(0, 0, [], frozenset())
    return sql, ends


def tree_missing_mask_sql(tree: dict[int, Node], columns: dict[str, str] | None, first: int, bits: int) -> str:
    """Bit d set when the split at depth `first` + d of the row's path sent it right for a missing value.

    Covers `bits` levels; deeper trees take several masks.
    """
    columns = columns or {}

    def leaf(node: Node | None) -> str:
        return "0L"

    def split(node: Node, depth: int, left: str, right: str) -> str:
        cond = _condition(node, columns)
        if node.feature is None:
            missing = "true"
        else:
            col = columns.get(node.feature, quote(node.feature))
            missing = f"({col} IS NULL OR isnan({col}))"
        bit = f"if({missing}, {1 << depth - first}L, 0L)" if first <= depth < first + bits else None
        right_mask = right if bit is None else bit if right == "0L" else f"({bit} + {right})"
        if cond is None:
            return right_mask
        return f"if({cond}, {left}, {right_mask})"

    return _walk(tree, 0, 0, leaf, split, frozenset())


def margin_sql(model: TreeModel, columns: dict[str, str] | None = None) -> str:
    """Base margin plus every tree's leaf value, added left to right in tree order."""
    terms = [double_literal(model.base_margin)]
    terms += [f"({tree_value_sql(model.trees[t], columns)})" for t in model.tree_ids]
    return " + ".join(terms)
