"""Train random forests and gradient-boosted trees on large datasets, cached in blocks at one byte per feature value.

Each tree level is one Spark job that aggregates histograms over all rows. Bins, splits and leaves follow MLlib's
rules, and the result is an MLlib model. MLlib caches several objects per row, plus a bootstrap count and node ID per
row and tree for forests. This module recomputes those on every pass, so its random samples differ from MLlib's.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models import histograms
from riskloom.models.estimators import Boosting, Forest, ModelSpec
from riskloom.models.histograms import BINS
from riskloom.models.tree_models import boosted_model, forest_model

BLOCK_ROWS = 32_768

# These limits bound memory use: each level allocates histograms for every node and candidate feature.
MAX_DEPTH = 10
MAX_FEATURES = 256

# Only the bin edges are computed from a sample. The sample size matches MLlib's.
_EDGE_SAMPLE_ROWS = 10_000
_QUANTILES = 32

_HISTOGRAM_CELLS_PER_TASK = 1 << 23
_MERGE_FAN_IN = 32
_TREES_PER_CHECKPOINT = 20
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)


def supports_binned_fit(spec: ModelSpec, features: int) -> bool:
    return (
        isinstance(spec, (Forest, Boosting))
        and 0 < spec.max_depth <= MAX_DEPTH
        and features <= MAX_FEATURES
    )


def fit_binned(
    spec: Forest | Boosting,
    train_df: DataFrame,
    label_rows: Sequence[int],
    tasks: int | None,
) -> Model:
    """Fit on all checkpointed ``features`` and ``label`` rows. ``label_rows`` holds the counts of labels 0 and 1."""
    rows = sum(label_rows)
    weights = rows / (2 * np.array(label_rows)) if spec.balanced else np.ones(2)
    edges = _compute_bin_edges(train_df, rows, weights, spec.seed)
    blocks = _build_blocks(
        train_df, edges, tasks or train_df.sparkSession.sparkContext.defaultParallelism
    ).persist(_STORAGE_LEVEL)
    grow_trees, to_model = (
        (_grow_forest, forest_model)
        if isinstance(spec, Forest)
        else (_grow_boosted_trees, boosted_model)
    )
    try:
        trees = grow_trees(blocks, spec, len(edges), weights, spec.seed % 2**64)
    finally:
        blocks.unpersist()
    return to_model(train_df.sparkSession, spec, trees, edges)


def _compute_bin_edges(
    train_df: DataFrame, rows: int, weights: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Compute bin edges per feature from the same rows MLlib samples, so the candidate splits match MLlib's."""
    spark = train_df.sparkSession
    fraction = min(1.0, _EDGE_SAMPLE_ROWS / rows)
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sample_jdf = spark._jsparkSession.createDataFrame(
        train_df._jdf.javaRDD().sample(False, fraction, sample_seed),
        train_df._jdf.schema(),
    )
    sample = (
        DataFrame(sample_jdf, spark)
        .select(vector_to_array("features").alias("values"), "label")
        .toArrow()
    )
    row_weights = weights[sample["label"].to_numpy().astype(int)]
    return [
        _compute_quantile_edges(values, row_weights, fraction * rows)
        for values in histograms.to_feature_major(sample)
    ]


def _compute_quantile_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split values into bins of similar weight, padding with zeros to ``expected_weight``."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 1e-9:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= _QUANTILES:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    edges = []
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target = (len(edges) + 1) * expected_weight / _QUANTILES
        if abs(current_weight - target) < abs(next_weight - target):
            edges.append(midpoint)
    return np.array(edges[: BINS - 1])


def _build_blocks(train_df: DataFrame, edges: Sequence[np.ndarray], tasks: int) -> RDD:
    """Bin rows into blocks spread evenly over ``tasks`` partitions. Block contents depend only on the input layout."""
    n_partitions = train_df.rdd.getNumPartitions()

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer) >= BLOCK_ROWS:
                yield buffer[:BLOCK_ROWS]
                buffer = buffer[BLOCK_ROWS:]
        if buffer:
            yield buffer

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, chunk in enumerate(iter_chunks(batches)):
            columns = zip(edges, histograms.to_feature_major(chunk))
            bins = np.array(
                [np.searchsorted(thresholds, values) for thresholds, values in columns],
                np.uint8,
            )
            block_id = i * n_partitions + chunk["part"][0].as_py()
            labels = chunk["label"].to_numpy().astype(np.uint8)
            yield pa.record_batch(
                {
                    "number": [block_id],
                    "bins": [bins.tobytes()],
                    "labels": [labels.tobytes()],
                }
            )

    def decode_block(entry: tuple[int, tuple[bytes, bytes]]) -> histograms.Block:
        bins, labels = (np.frombuffer(payload, np.uint8) for payload in entry[1])
        return entry[0], bins.reshape(-1, len(labels)), labels

    rows = train_df.select(
        F.spark_partition_id().alias("part"),
        vector_to_array("features").alias("values"),
        "label",
    )
    encoded_rdd = rows.mapInArrow(
        encode_blocks, "number long, bins binary, labels binary"
    ).rdd.map(lambda row: (row[0], row[1:]))
    return encoded_rdd.partitionBy(tasks, int).map(decode_block)


def _grow_forest(
    blocks: RDD, spec: Forest, features: int, weights: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Grow multiple trees per pass. Executors reduce histograms and pick splits, so only trees reach the driver."""
    n_candidates = math.ceil(math.sqrt(features)) if spec.trees > 1 else features
    sampling_kwargs = {"seed": seed, "features": features, "tried": n_candidates}

    def grow_level(
        tree_group: dict[int, np.ndarray], level: int
    ) -> dict[int, np.ndarray]:
        def split_nodes(entry: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            tree_id, counts = entry
            candidates = histograms.sample_candidate_features(
                number=tree_id, level=level, **sampling_kwargs
            )
            return tree_id, histograms.split_level(
                tree_group[tree_id], candidates, counts, counts * [[0], [1]], weights, 1
            )

        counts_rdd = blocks.mapPartitions(
            partial(
                histograms.bootstrap_counts,
                trees=tree_group,
                level=level,
                **sampling_kwargs,
            )
        )
        return (
            counts_rdd.reduceByKey(add, blocks.getNumPartitions(), int)
            .map(split_nodes)
            .collectAsMap()
        )

    trees = dict.fromkeys(range(spec.trees), histograms.create_tree(spec.max_depth))
    for level in range(spec.max_depth):
        n_passes = math.ceil(
            spec.trees * n_candidates * (2 * BINS << level) / _HISTOGRAM_CELLS_PER_TASK
        )
        for offset in range(n_passes):
            trees |= grow_level(
                {
                    tree_id: trees[tree_id]
                    for tree_id in range(offset, spec.trees, n_passes)
                },
                level,
            )
    return list(trees.values())


def _grow_boosted_trees(
    blocks: RDD, spec: Boosting, features: int, weights: np.ndarray, seed: int
) -> list[np.ndarray]:
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _MERGE_FAN_IN)))
    previous_rdd = blocks
    scored_rdd = blocks.map(lambda block: (block, np.zeros(len(block[2]))))
    trees = []
    try:
        for tree_id, tree_weight in enumerate(spec.tree_weights):
            tree = histograms.create_tree(spec.max_depth)
            sum_residuals = partial(
                histograms.residual_sums,
                number=tree_id,
                seed=seed,
                share=spec.row_share,
            )
            for level in range(spec.max_depth):
                counts, totals = scored_rdd.map(
                    partial(sum_residuals, tree=tree, level=level)
                ).treeReduce(add, reduce_depth)
                candidates = np.indices(counts.shape[:2])[0]
                tree = histograms.split_level(
                    tree, candidates, counts, totals, weights, spec.min_leaf_rows
                )
            trees.append(tree)
            previous_rdd.unpersist()
            updated_rdd = scored_rdd.map(
                partial(
                    histograms.add_tree,
                    tree=tree,
                    depth=spec.max_depth,
                    step=tree_weight,
                )
            )
            previous_rdd, scored_rdd = scored_rdd, updated_rdd.persist(_STORAGE_LEVEL)
            if len(trees) % _TREES_PER_CHECKPOINT == 0:
                scored_rdd.checkpoint()
    finally:
        previous_rdd.unpersist()
        scored_rdd.unpersist()
    return trees
