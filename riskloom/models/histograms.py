"""Compute per-level tree histograms from blocks of binned rows, and find splits from the aggregated histograms.

A tree is an array of nodes: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``. A node with no rows
is unused, and one with no gain is a leaf. A histogram is indexed by candidate feature, node, label and bin.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

# MLlib targets 32 bins, but can produce one or two more when the sample's total weight is higher than expected.
BINS = 35

# (block id used to seed sampling, bin indices by feature and row, labels)
Block = tuple[int, np.ndarray, np.ndarray]

# ``sums`` holds a node's row count, total weight and weighted target sum. Rows with bin <= ``cut`` go left.
_NODE_DTYPE = [("feature", "i8"), ("cut", "u1"), ("gain", "f8"), ("sums", "f8", 3)]
_GAIN_EPSILON = 1e-20
# Multiples of this step sum exactly in floating point, so task completion order does not affect the model.
_RESIDUAL_STEP = 2.0**-26


def to_feature_major(rows: pa.Table) -> np.ndarray:
    """Convert the ``values`` array column to a matrix of shape (features, rows)."""
    return rows["values"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T


def create_tree(depth: int) -> np.ndarray:
    tree = np.zeros(2 << depth, _NODE_DTYPE)
    tree["cut"] = BINS
    return tree


def _route_to_nodes(
    tree: np.ndarray, levels: int, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's node offset within the level at depth ``levels``. Rows that reach a leaf early keep going left."""
    feature_offsets = tree["feature"] * bins.shape[1]
    thresholds = tree["cut"].copy()
    nodes = np.ones(len(rows), np.intp)
    for _ in range(levels):
        goes_right = bins.take(feature_offsets.take(nodes) + rows) > thresholds.take(
            nodes
        )
        nodes += nodes
        nodes += goes_right
    return nodes - (1 << levels)


def sample_candidate_features(
    seed: int, number: int, level: int, features: int, tried: int
) -> np.ndarray:
    """Sample ``tried`` candidate features per node at one level of tree ``number``, indexed by candidate and node."""
    random_keys = np.random.default_rng([seed, 0, number, level]).random(
        (features, 1 << level)
    )
    return np.sort(random_keys.argsort(axis=0)[:tried], axis=0)


def bootstrap_counts(
    blocks: Iterable[Block],
    trees: Mapping[int, np.ndarray],
    level: int,
    seed: int,
    features: int,
    tried: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute each tree's count histogram over its bootstrap sample, using Poisson(1) sample counts per row."""
    poisson_cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    candidates = {
        tree_id: sample_candidate_features(seed, tree_id, level, features, tried)
        for tree_id in trees
    }
    histograms = {tree_id: np.zeros((tried, 2 * BINS << level)) for tree_id in trees}
    for block_id, bins, labels in blocks:
        for tree_id, tree in trees.items():
            rng = np.random.default_rng([seed, 1, tree_id, block_id])
            sample_counts = poisson_lookup.take(
                rng.integers(1 << 16, size=len(labels), dtype=np.uint16)
            )
            sampled_rows = np.flatnonzero(sample_counts > 0)
            node_offsets = _route_to_nodes(tree, level, bins, sampled_rows)
            sample_weights = sample_counts.take(sampled_rows).astype(float)
            bin_offsets = (2 * node_offsets + labels.take(sampled_rows)) * BINS
            for feature_offsets, histogram in zip(
                candidates[tree_id] * len(labels), histograms[tree_id]
            ):
                np.add.at(
                    histogram,
                    bin_offsets
                    + bins.take(feature_offsets.take(node_offsets) + sampled_rows),
                    sample_weights,
                )
    return (
        (tree_id, histogram.reshape(tried, -1, 2, BINS))
        for tree_id, histogram in histograms.items()
    )


def residual_sums(
    scored: tuple[Block, np.ndarray],
    tree: np.ndarray,
    number: int,
    level: int,
    seed: int,
    share: float,
) -> np.ndarray:
    """Compute histograms of row counts and log-loss pseudo-residuals. The first tree fits the -1/+1 labels directly."""
    (block_id, bins, labels), margins = scored
    if share < 1:
        sampled_rows = np.flatnonzero(
            np.random.default_rng([seed, 1, number, block_id]).random(len(labels))
            < share
        )
        bins = bins.take(sampled_rows, axis=1)
        labels = labels.take(sampled_rows)
        margins = margins.take(sampled_rows)
    residuals = signed_labels = 2.0 * labels - 1
    if number:
        residuals = (
            np.rint(
                signed_labels
                * (4 / _RESIDUAL_STEP)
                / (1 + np.exp(2 * signed_labels * margins))
            )
            * _RESIDUAL_STEP
        )
    bin_offsets = (
        2 * _route_to_nodes(tree, level, bins, np.arange(len(labels))) + labels
    ) * BINS
    histograms = np.zeros((len(bins), 2 * BINS << level), complex)
    # Accumulate the row count (real part) and the residual sum (imaginary part) in one operation.
    increments = 1 + 1j * residuals
    for feature_bins, histogram in zip(bins, histograms):
        np.add.at(histogram, bin_offsets + feature_bins, increments)
    return np.stack([histograms.real, histograms.imag]).reshape(
        2, len(bins), -1, 2, BINS
    )


def add_tree(
    scored: tuple[Block, np.ndarray], tree: np.ndarray, depth: int, step: float
) -> tuple[Block, np.ndarray]:
    """Return the block and its margins after adding the fitted tree's predictions, scaled by ``step``."""
    (_, bins, labels), margins = scored
    leaf_values = np.zeros(1 << depth)
    for node in np.flatnonzero(tree["sums"][:, 0]).tolist():
        _, weight, target_sum = tree["sums"][node]
        leaf_values[(node << depth + 1 - node.bit_length()) - len(leaf_values)] = (
            step * target_sum / weight
        )
    return scored[0], margins + leaf_values.take(
        _route_to_nodes(tree, depth, bins, np.arange(len(labels)))
    )


def split_level(
    tree: np.ndarray,
    candidates: np.ndarray,
    counts: np.ndarray,
    target_sums: np.ndarray,
    class_weights: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Return a copy of the tree with the nodes at the histograms' level split to maximize variance reduction.

    For 0/1 labels, Gini impurity is twice the variance. ``class_weights`` holds the weights of the two labels.
    """
    bin_stats = np.stack(
        [counts.sum(axis=2), class_weights @ counts, class_weights @ target_sums]
    ).transpose(0, 2, 1, 3)
    left = bin_stats.cumsum(axis=3)[..., :-1].reshape(3, bin_stats.shape[1], -1)
    right = bin_stats[..., :0:-1].cumsum(axis=3)[..., ::-1].reshape(left.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / (left[1] + right[1])) ** 2
        )
    gains[np.minimum(left[0], right[0]) < min_rows] = 0
    tree, level_width = tree.copy(), len(gains)
    if level_width == 1:
        tree["sums"][1] = left[:, 0, 0] + right[:, 0, 0]
    node_offsets = np.flatnonzero(
        (gains.max(axis=1) > _GAIN_EPSILON)
        & (tree["sums"][level_width : 2 * level_width, 0] > 0)
    )
    nodes = node_offsets + level_width
    best_splits = gains[node_offsets].argmax(axis=1)
    best_candidates, tree["cut"][nodes] = np.divmod(best_splits, BINS - 1)
    tree["feature"][nodes], tree["gain"][nodes] = (
        candidates[best_candidates, node_offsets],
        gains[node_offsets, best_splits],
    )
    tree["sums"][2 * nodes], tree["sums"][2 * nodes + 1] = (
        left[:, node_offsets, best_splits].T,
        right[:, node_offsets, best_splits].T,
    )
    return tree
