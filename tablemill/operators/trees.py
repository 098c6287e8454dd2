"""Regression trees fitted on a single table, one level per pass.

MLlib's trees always draw their thresholds from a sample, so they miss rare values and depend on
the partitioning. This implementation evaluates every threshold unless ``max_bins`` is set.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.functions.columns import (
    as_double_sql,
    column,
    double_literal_sql,
    make_unique_name,
)
from tablemill.operators import tree_histograms
from tablemill.operators.blocks import CachedBlocks, as_matrix, cache_blocks
from tablemill.operators.prepare import validate_regression_columns, filter_usable_rows
from tablemill.operators.tree_histograms import TOTAL, WEIGHT
from tablemill.operators.tree_model import MAX_DEPTH, ROOT_NODE_ID, Node, Tree
from tablemill.operators.tree_splits import (
    Split,
    find_best_splits,
    midpoint,
    build_feature_ordering,
)
from tablemill.storage.workspace import materialize

# Takes a tree and the depth of its deepest nodes, and returns their splits keyed by node id.
SplitSearch = Callable[[Tree, int], dict[int, Split]]


def tree_fit(
    train: DataFrame,
    target: str,
    features: Sequence[str],
    max_depth: int = 3,
    *,
    max_bins: int | None = None,
    subset: Sequence[str] | None = None,
) -> Tree:
    """Fit a tree on the complete rows. Raises ``InvalidColumnsError`` or ``NoUsableRowsError``.

    Each node uses the split that most reduces squared error, or stays a leaf if none reduces it.
    Thresholds are midpoints between a feature's adjacent values across all training rows. Ties go
    to the earlier feature, then the lower threshold.

    Args:
        max_bins: Use only global quantiles as candidate thresholds, which is much cheaper for
            continuous features.
        subset: Check only these columns for missing values.
    """
    validate_regression_columns(train, target, features)
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"max_depth must lie between 0 and {MAX_DEPTH}, not {max_depth}."
        )
    aliases = {f"x{i}": name for i, name in enumerate(features)}
    usable_df = filter_usable_rows(train, [*features, target], subset).selectExpr(
        *(f"{as_double_sql(name)} AS {alias}" for alias, name in aliases.items()),
        f"{as_double_sql(target)} AS y",
    )
    if max_bins is None:
        # Rows with identical features always reach the same node, so aggregate them once up front.
        agg_exprs = (
            "double(count(*)) AS weight",
            "sum(y) AS total",
            "var_pop(y) AS variance",
        )
        weighted_df = materialize(
            usable_df.groupBy(*aliases).agg(*map(F.expr, agg_exprs))
        )
    else:
        weighted_df = usable_df.selectExpr(
            *aliases, "1D AS weight", "y AS total", "0D AS variance"
        )

    with cache_blocks(weighted_df, as_matrix) as blocks:
        count, total = blocks.sum(
            lambda block: block[[WEIGHT, TOTAL]].sum(axis=1), 2
        ).tolist()
        if not count:
            raise NoUsableRowsError("There is no complete row to fit.")
        initial_tree = Tree(
            tuple(aliases),
            {ROOT_NODE_ID: Node(row_count=int(count), prediction=total / count)},
        )
        if max_bins is None:
            thresholds = tree_histograms.compute_exact_thresholds(
                blocks, len(aliases), max_depth
            )
        else:
            thresholds = tree_histograms.compute_quantile_thresholds(
                usable_df, list(aliases), max_bins
            )
        if thresholds is None:
            find_splits = _make_sort_based_search(weighted_df, initial_tree.features)
        else:
            find_splits = partial(
                tree_histograms.splits_from_histograms, blocks, thresholds
            )
        nodes = _compute_impurities(
            _grow_tree(initial_tree, find_splits, max_depth), blocks
        )
    named_nodes = {
        node_id: replace(node, feature=aliases.get(node.feature))
        for node_id, node in nodes.items()
    }
    return Tree(tuple(features), named_nodes)


def tree_predict(
    model: Tree, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction as a native column expression. Supports streaming DataFrames."""
    return df.withColumn(output_col, model.prediction())


def prediction_sample(
    scored_df: DataFrame,
    target: str,
    features: Sequence[str],
    n: int = 15,
    order_by: Sequence[str] | None = None,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` and the features, with ``Predicted <target>``."""
    output_col = make_unique_name(f"Predicted {target}", features)
    sample_df = scored_df.orderBy(*map(column, [*(order_by or ()), *features])).limit(n)
    return sample_df.select(
        *map(column, features), column(prediction_col).alias(output_col)
    )


def _grow_tree(tree: Tree, find_splits: SplitSearch, max_depth: int) -> Tree:
    for depth in range(max_depth):
        splits = find_splits(tree, depth)
        if not splits:
            break
        nodes = dict(tree.nodes)
        for parent, split in splits.items():
            feature = tree.features[split.feature]
            nodes[parent] = replace(
                nodes[parent], feature=feature, threshold=split.threshold
            )
            nodes[2 * parent] = Node(
                row_count=split.left_rows, prediction=split.left_mean
            )
            nodes[2 * parent + 1] = Node(
                row_count=split.right_rows, prediction=split.right_mean
            )
        tree = replace(tree, nodes=nodes)
    return tree


def _make_sort_based_search(
    weighted_df: DataFrame, features: Sequence[str]
) -> SplitSearch:
    """Build an exact, distributed split search for features of any cardinality."""
    weighted_df = weighted_df.withColumn("features", F.array(*features))
    ordering = build_feature_ordering(weighted_df)

    def find_splits(tree: Tree, depth: int) -> dict[int, Split]:
        level_df = weighted_df.withColumn("node_id", tree.leaf_id()).filter(
            f"node_id >= {2**depth}"
        )
        best_splits = find_best_splits(level_df, ordering).collect()
        if not best_splits:
            return {}
        bounds = (
            (features[row.feature], double_literal_sql(row.below))
            for row in best_splits
        )
        next_values = weighted_df.selectExpr(
            *(f"min({x}) FILTER (WHERE {x} > {b})" for x, b in bounds)
        )
        return {
            row.node_id: Split(
                row.feature,
                midpoint(row.below, next_value),
                int(row.left_rows),
                row.left_mean,
                int(row.right_rows),
                row.right_mean,
            )
            for row, next_value in zip(best_splits, next_values.first())
        }

    return find_splits


def _compute_impurities(tree: Tree, blocks: CachedBlocks) -> dict[int, Node]:
    """Compute each node's impurity by aggregating the leaves' squared errors bottom-up."""
    squared_errors = tree_histograms.compute_leaf_squared_errors(blocks, tree).tolist()
    for node_id, node in sorted(tree.nodes.items(), reverse=True):
        if node_id != ROOT_NODE_ID:
            mean_diff = node.prediction - tree.nodes[node_id // 2].prediction
            squared_errors[node_id // 2] += (
                squared_errors[node_id] + node.row_count * mean_diff**2
            )
    return {
        node_id: replace(node, impurity=squared_errors[node_id] / node.row_count)
        for node_id, node in tree.nodes.items()
    }
