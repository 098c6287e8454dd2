"""A fitted regression tree, and the expressions that score rows with it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import as_double_sql, double_literal_sql
from tablemill.storage.paths import SharedPath

ROOT_NODE_ID = 1

# A tree is evaluated as one nested expression, which doubles in size with every level.
MAX_DEPTH = 10

NODE_SCHEMA = (
    "node_id int, feature string, threshold double,"
    " row_count bigint, prediction double, impurity double"
)


@dataclass(frozen=True, kw_only=True)
class Node:
    """A node's split, if any, and the count, mean and variance of its training targets."""

    feature: str | None = None
    threshold: float | None = None
    row_count: int
    prediction: float
    impurity: float | None = None


@dataclass(frozen=True)
class Tree:
    """A regression tree with nodes keyed by id.

    Node n routes rows with ``feature <= threshold`` to node 2n and all others to node 2n + 1.
    """

    features: Sequence[str]
    nodes: Mapping[int, Node]

    def prediction(self, max_depth: int = MAX_DEPTH) -> Column:
        """Return the mean training target of each row's leaf, or null if a feature is null or NaN.

        Training is greedy, so truncating at ``max_depth`` is equivalent to fitting to that depth.
        """
        not_missing = (
            f"NOT isnan(coalesce({as_double_sql(name)}, 'NaN'))"
            for name in self.features
        )
        mean_sql = self._walk_sql(
            lambda node_id: double_literal_sql(self.nodes[node_id].prediction),
            max_depth,
        )
        return F.expr(f"IF({' AND '.join(not_missing)}, {mean_sql}, NULL)")

    def leaf_id(self) -> Column:
        """Return each row's leaf id, assuming no feature is missing."""
        return F.expr(self._walk_sql("int({})".format, MAX_DEPTH))

    def leaf_finder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a NumPy equivalent of ``leaf_id`` for use on executors.

        The function takes a matrix whose leading rows are the features.
        """
        splits = [
            (node_id, self.features.index(node.feature), node.threshold)
            for node_id, node in sorted(self.nodes.items())
            if node.feature is not None
        ]

        def find_leaves(block: np.ndarray) -> np.ndarray:
            node_ids = np.full(block.shape[1], ROOT_NODE_ID)
            for node_id, feature, threshold in splits:
                indices = np.flatnonzero(node_ids == node_id)
                node_ids[indices] = 2 * node_id + (block[feature, indices] > threshold)
            return node_ids

        return find_leaves

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with the columns of ``NODE_SCHEMA``."""
        rows = (
            (node_id, *astuple(node)) for node_id, node in sorted(self.nodes.items())
        )
        return create_local_dataframe(spark, rows, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tree to a new JSON file."""
        nodes = [
            {"node_id": node_id, **vars(node)} for node_id, node in self.nodes.items()
        ]
        SharedPath(spark, path).write_json(
            {"features": list(self.features), "nodes": nodes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tree":
        """Load a tree written by ``save``."""
        saved = SharedPath(spark, path).read_json()
        nodes = {fields.pop("node_id"): Node(**fields) for fields in saved["nodes"]}
        return cls(tuple(saved["features"]), nodes)

    def _walk_sql(self, leaf_to_sql: Callable[[int], str], max_depth: int) -> str:
        """Build SQL that traverses the tree and yields ``leaf_to_sql`` of a row's final node id."""

        def build_node_sql(node_id: int) -> str:
            node = self.nodes[node_id]
            if node.feature is None or node_id >= 2**max_depth:
                return leaf_to_sql(node_id)
            condition = (
                f"{as_double_sql(node.feature)} <= {double_literal_sql(node.threshold)}"
            )
            return f"IF({condition}, {build_node_sql(2 * node_id)}, {build_node_sql(2 * node_id + 1)})"

        return build_node_sql(ROOT_NODE_ID)
