"""Convert trained trees to MLlib models so they can be scored, saved and loaded through the standard API."""

import json
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import SparkSession

from riskloom.models.estimators import Boosting, Forest
from riskloom.operators.frames import create_local_df
from riskloom.sources import files
from riskloom.sources.scratch import get_shared_folder

_NODE_DATA_SQL = """named_struct(
    'id', int(id), 'prediction', prediction, 'impurity', impurity, 'impurityStats', stats, 'rawCount', bigint(count),
    'gain', if(gain > 0, gain, -1D), 'leftChild', int(if(gain > 0, child, -1)),
    'rightChild', int(if(gain > 0, child + 1, -1)),
    'split', named_struct(
        'featureIndex', int(if(gain > 0, feature, -1)),
        'leftCategoriesOrThreshold', if(gain > 0, array(threshold), array()),
        'numCategories', -1
    )
) AS nodeData"""


def forest_model(
    spark: SparkSession,
    spec: Forest,
    trees: Sequence[np.ndarray],
    edges: Sequence[np.ndarray],
) -> Model:
    def build_node_data(tree: np.ndarray) -> dict[str, object]:
        nodes, weight, positive_weight = _extract_nodes(_prune_tree(tree), edges)
        rate = positive_weight / weight
        stats = np.column_stack([weight - positive_weight, positive_weight])
        node_metrics = {
            "prediction": 1.0 * (rate > 0.5),
            "impurity": 2 * rate * (1 - rate),
            "gain": 2 * nodes["gain"],
        }
        return {**nodes, **node_metrics, "stats": stats.tolist()}

    return _load_mllib_model(
        spark, spec, list(map(build_node_data, trees)), [1.0] * len(trees), len(edges)
    )


def boosted_model(
    spark: SparkSession,
    spec: Boosting,
    trees: Sequence[np.ndarray],
    edges: Sequence[np.ndarray],
) -> Model:
    """Build an MLlib GBT model. Squared residuals are set to NaN because scores and importances do not use them."""

    def build_node_data(tree: np.ndarray) -> dict[str, object]:
        nodes, weight, target_sum = _extract_nodes(tree, edges)
        nans = np.full_like(target_sum, np.nan)
        stats = np.column_stack([weight, target_sum, nans])
        return {
            **nodes,
            "prediction": target_sum / weight,
            "impurity": nans,
            "stats": stats.tolist(),
        }

    return _load_mllib_model(
        spark, spec, list(map(build_node_data, trees)), spec.tree_weights, len(edges)
    )


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Merge sibling leaves that predict the same label, as MLlib does."""
    tree = tree.copy()
    predictions = 2 * tree["sums"][:, 2] > tree["sums"][:, 1]
    gains = tree["gain"]
    for level in reversed(range(len(tree).bit_length() - 2)):
        left = np.arange(2 << level, 4 << level, 2)
        left = left[
            (gains[left] == 0)
            & (gains[left + 1] == 0)
            & (predictions[left] == predictions[left + 1])
        ]
        gains[left // 2] = tree["sums"][left] = tree["sums"][left + 1] = 0
    return tree


def _extract_nodes(
    tree: np.ndarray, edges: Sequence[np.ndarray]
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return the non-empty nodes, numbered breadth-first from 0, with their weights and weighted target sums."""
    node_indices = np.flatnonzero(tree["sums"][:, 0])
    features, split_bins, gains = (
        tree[name][node_indices] for name in ("feature", "cut", "gain")
    )
    count, weight, target_sum = tree["sums"][node_indices].T
    thresholds = np.array(
        [
            edges[feature][split_bin] if gain else 0.0
            for feature, split_bin, gain in zip(features, split_bins, gains)
        ]
    )
    links = {
        "id": np.arange(len(node_indices)),
        "child": np.searchsorted(node_indices, 2 * node_indices),
    }
    return (
        {
            **links,
            "count": count,
            "gain": gains,
            "feature": features,
            "threshold": thresholds,
        },
        weight,
        target_sum,
    )


def _load_mllib_model(
    spark: SparkSession,
    spec: Forest | Boosting,
    trees: Sequence[Mapping],
    weights: Sequence[float],
    num_features: int,
) -> Model:
    """Write tree and node tables in MLlib's format and load them, since tree models have no public constructor."""

    def build_metadata_json(class_name: str, param_map: Mapping[str, object]) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
            "timestamp": 0,
        }
        sizes = {"numFeatures": num_features, "numClasses": 2, "numTrees": len(trees)}
        params = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {**identity, **sizes, **params, "sparkVersion": spark.version}
        )

    estimator = spec.estimator(0)
    explicit_params = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    model_metadata = build_metadata_json(
        f"classification.{spec.fitted_class.__name__}",
        {**explicit_params, "impurity": estimator.getImpurity()},
    )
    tree_class = "classification.DecisionTreeClassificationModel"
    if isinstance(spec, Boosting):
        tree_class = "regression.DecisionTreeRegressionModel"
    tree_metadata = [
        (tree_id, build_metadata_json(tree_class, {}), float(weight))
        for tree_id, weight in enumerate(weights)
    ]
    node_tables = (
        pa.table({**tree, "tree": np.full(len(tree["id"]), tree_id)})
        for tree_id, tree in enumerate(trees)
    )
    tables = {
        "treesMetadata": create_local_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ),
        "data": spark.createDataFrame(pa.concat_tables(node_tables)).selectExpr(
            "int(tree) AS treeID", _NODE_DATA_SQL
        ),
    }
    with files.temporary_folder(spark, get_shared_folder(spark), "trees") as folder:
        files.write_bytes(
            spark, files.join(folder, "metadata", "part-00000"), model_metadata.encode()
        )
        for name, df in tables.items():
            df.write.parquet(files.join(folder, name))
        return spec.fitted_class.load(folder)
