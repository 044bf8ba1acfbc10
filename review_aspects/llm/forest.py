"""Compiles a random forest into a single SQL expression that can score array elements."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, expr

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as one nested SQL ``IF`` per tree, over a feature struct ``point``."""

    trees: tuple[str, ...]

    def vote_shares(self, points: Column) -> Column:
        """Return the fraction of trees that predict 1 for each feature struct in an array."""
        score_lambda = expr(f"point -> ({' + '.join(self.trees)}) / {len(self.trees)}")
        return call_function("transform", points, score_lambda)


def fit_forest(
    train_df: DataFrame, num_trees: int = 25, max_depth: int = 8, seed: int = 7
) -> Forest:
    """Fit a forest to a 0/1 ``label``. All other columns must be non-null numeric features."""
    feature_cols = [name for name in train_df.columns if name != "label"]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=seed,
    )
    tree_dumps = [
        tree.toDebugString.splitlines()[1:] for tree in classifier.fit(assembled).trees
    ]
    return Forest(
        tuple(_subtree_to_sql(iter(lines), feature_cols) for lines in tree_dumps)
    )


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Consume the next subtree from a tree's ``toDebugString`` lines and convert it to SQL."""
    line = next(lines).strip()
    split = _SPLIT_PATTERN.fullmatch(line)
    if split is None:
        return str(int(float(line.removeprefix("Predict: "))))
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)  # Skip the "Else" line that starts the right branch.
    return f"IF(point.{feature_cols[int(split[1])]} <= {split[2]}D, {left_sql}, {_subtree_to_sql(lines, feature_cols)})"
