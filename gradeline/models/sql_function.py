"""Grade models as SQL expressions, and registering them as session functions.

Linear models compile to map lookups (see :mod:`gradeline.models.linear`).
Tree ensembles become an array of nodes, read from the fitted MLlib model,
that each row is led through from the root to a leaf.
Either way the registered function runs in the JVM, so SQL callers score
rows with no Python worker and no per-row round trip.
"""

from __future__ import annotations

import json

from gradeline.models.features import FLAG_FEATURE, SCORE_FEATURE


def sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(x: float) -> str:
    if x != x:
        return "CAST('NaN' AS DOUBLE)"
    if x in (float("inf"), float("-inf")):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{x!r}D"


def codes_sql(c: str) -> str:
    """The distinct, trimmed, non-empty codes of a comma-joined text."""
    return f"array_distinct(filter(transform(split({c}, ','), x -> trim(x)), x -> x <> ''))"


_TREES_DDL = "trees ARRAY<ARRAY<STRUCT<feature: STRING, most: DOUBLE, low: INT, high: INT, value: ARRAY<DOUBLE>>>>"


def tree_nodes(java_tree, names: list[str], leaf) -> list[dict]:
    """The nodes of one fitted MLlib tree, the root first; ``leaf`` gives a leaf's value per label.

    A row goes on to node ``low`` (1-based) if its ``feature`` is at ``most`` so much, else to ``high``.
    """
    nodes: list[dict] = []

    def add(node) -> int:
        nodes.append({})
        at = len(nodes)
        if node.getClass().getSimpleName() == "LeafNode":
            nodes[at - 1] = {"value": leaf(node)}
        else:
            split = node.split()
            low, high = add(node.leftChild()), add(node.rightChild())
            nodes[at - 1] = {"feature": names[split.featureIndex()], "most": split.threshold(), "low": low, "high": high}
        return at

    add(java_tree.rootNode())
    return nodes


def trees_sql(trees: list[list[dict]], depth: int, n_labels: int, t: str, c: str, f: str, s: str) -> str:
    """SQL for the per-label sums of the leaf values that a row reaches.

    The trees are one constant array, so the expression stays the same size however
    many nodes they have. A leaf has no next node, so a row stays there.
    """
    data = f"from_json({sql_string(json.dumps({'trees': trees}))}, {sql_string(_TREES_DDL)}).trees"
    present = f"concat(array(concat('type=', {t})), transform({codes_sql(c)}, x -> concat('code=', x)))"
    value = (
        f"CASE nodes[at - 1].feature WHEN '{FLAG_FEATURE}' THEN CAST({f} AS DOUBLE) WHEN '{SCORE_FEATURE}' THEN CAST({s} AS DOUBLE) "
        "ELSE CAST(array_contains(present, nodes[at - 1].feature) AS DOUBLE) END"
    )
    step = f"coalesce(IF({value} <= nodes[at - 1].most, nodes[at - 1].low, nodes[at - 1].high), at)"
    reached = f"nodes[aggregate(sequence(1, {max(depth, 1)}), 1, (at, level) -> {step}) - 1].value"
    zeros = "array(" + ", ".join(["0D"] * n_labels) + ")"
    total = f"aggregate({data}, {zeros}, (sums, nodes) -> zip_with(sums, {reached}, (a, b) -> a + b))"
    return f"element_at(transform(array({present}), present -> {total}), 1)"


def argmax_label_sql(scores: str, labels: list[str], inputs: tuple[str, str, str, str]) -> str:
    """The label of the largest score (ties to the first label), null when an input is null.
    The score array is bound once through a lambda variable."""
    labels_sql = "array(" + ", ".join(sql_string(x) for x in labels) + ")"
    pick = (
        f"element_at(transform(array({scores}), r -> "
        f"element_at({labels_sql}, CAST(array_position(r, array_max(r)) AS INT))), 1)"
    )
    any_null = " OR ".join(f"{x} IS NULL" for x in inputs)
    return f"CASE WHEN {any_null} THEN CAST(NULL AS STRING) ELSE {pick} END"


def register(spark, model, name: str = "PredictGrade") -> None:
    """Register ``model`` as the session function ``name(type, codes, flag, score)``
    returning the predicted grade."""
    body = model.predicted_label_sql("t", "c", "f", "s")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING, c STRING, f DOUBLE, s DOUBLE) "
        f"RETURNS STRING RETURN {body}"
    )
