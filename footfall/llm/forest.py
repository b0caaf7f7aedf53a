"""A random forest trained with Spark ML and evaluated as a column expression.

Spark ML scores whole rows only. As an expression, a forest can also score the elements of an
array in place, so they need not be exploded and shuffled back together.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import let

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NODES_SCHEMA = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat list of nodes. Each leaf has a `vote` and points to itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, examples: DataFrame, n_trees: int = 25, depth: int = 10) -> "Forest":
        """Train on rows with an array of doubles, `features`, and a boolean `label`."""
        train_df = examples.select(
            array_to_vector(F.col("features")), F.col("label").cast("double")
        )
        classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=0)
        debug_string = classifier.fit(train_df.toDF("features", "label")).toDebugString
        nodes = []
        node_matches = _NODE_PATTERN.finditer(debug_string)
        return cls(
            nodes, [_parse_tree(node_matches, nodes) for _ in range(n_trees)], depth
        )

    def score(self, features: Column) -> Column:
        """Return the fraction of trees that predict the positive class."""
        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES_SCHEMA)
        levels = F.sequence(F.lit(1), F.lit(self.depth))

        def sum_votes(values: Column) -> Column:
            def descend(node_idx: Column, _: Column) -> Column:
                node = nodes[node_idx]
                is_low = values[node["feature"]] <= node["threshold"]
                return F.when(is_low, node["low"]).otherwise(node["high"])

            def add_vote(total: Column, root: Column) -> Column:
                return total + nodes[F.aggregate(levels, root, descend)]["vote"]

            return F.aggregate(F.lit(self.roots), F.lit(0.0), add_vote)

        return let(features, sum_votes) / len(self.roots)


def _parse_tree(node_matches: Iterator[re.Match], nodes: list[dict]) -> int:
    """Append the next tree from a preorder model debug string to `nodes`; return its root index."""
    feature, threshold, vote = next(node_matches).groups()
    node_idx = len(nodes)
    node = {"feature": 0, "threshold": 0.0, "low": node_idx, "high": node_idx}
    nodes.append(node)
    if vote is None:
        node.update(feature=int(feature), threshold=float(threshold))
        node.update(
            low=_parse_tree(node_matches, nodes), high=_parse_tree(node_matches, nodes)
        )
    else:
        node["vote"] = float(vote)
    return node_idx
