"""A random forest trained with MLlib and evaluated as a native Spark expression, even inside higher-order functions."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.corpus import evaluate_once

_NODES_TYPE = (
    "ARRAY<STRUCT<feature: INT, threshold: DOUBLE, low: INT, high: INT, vote: DOUBLE>>"
)
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Forest(NamedTuple):
    """All trees flattened into one list of `nodes`. Leaves point to themselves, so every traversal can take `depth` steps."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, training_df: DataFrame, trees: int, depth: int, seed: int = 0
    ) -> Forest:
        """Train on `training_df`, which has `features` (an array of doubles) and a boolean `label`."""
        vectorized_df = training_df.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
        )
        # PySpark only exposes the splits through the debug string, which lists the nodes in preorder.
        parsed_nodes = iter(
            _TREE_NODE_PATTERN.findall(classifier.fit(vectorized_df).toDebugString)
        )
        nodes = []

        def parse_tree() -> int:
            (feature, threshold, vote), index = next(parsed_nodes), len(nodes)
            nodes.append(
                {
                    "feature": 0,
                    "threshold": 0.0,
                    "low": index,
                    "high": index,
                    "vote": float(vote or 0),
                }
            )
            if not vote:
                nodes[index].update(
                    feature=int(feature),
                    threshold=float(threshold),
                    low=parse_tree(),
                    high=parse_tree(),
                )
            return index

        return cls(nodes, [parse_tree() for _ in range(trees)], depth)

    def vote(self, features: Column) -> Column:
        """Return the fraction of trees that predict true for an array of `features`."""

        def evaluate_trees(inputs: Column) -> Column:
            def next_node(node: Column, _: Column) -> Column:
                go_left = F.get(inputs.features, node.feature) <= node.threshold
                return inputs.nodes[F.when(go_left, node.low).otherwise(node.high)]

            def add_tree_vote(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + F.aggregate(
                        F.sequence(F.lit(1), F.lit(self.depth)),
                        inputs.nodes[root],
                        next_node,
                    ).vote
                )

            return F.aggregate(F.lit(self.roots), F.lit(0.0), add_tree_vote) / len(
                self.roots
            )

        nodes = F.from_json(F.lit(json.dumps(self.nodes)), _NODES_TYPE)
        return evaluate_once(
            F.struct(nodes.alias("nodes"), features.alias("features")), evaluate_trees
        )
