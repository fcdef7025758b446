"""Vectorized inference for registered tree models, and serialization of new trees to the registry format."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugecast.kernels.columns import list_lengths

_CELLS_PER_STEP = 1 << 14
_NODES_PER_STEP = 1 << 16


class NodeArrays(NamedTuple):
    """Flattened node arrays for multiple trees, ending with a sentinel node whose value is NaN.

    Both children of a leaf point to the leaf itself. A split with a missing predictor or threshold becomes a leaf
    with value NaN.
    """

    predictor: np.ndarray
    threshold: np.ndarray
    is_split: np.ndarray
    right: np.ndarray
    worth: np.ndarray


class Forest(NamedTuple):
    """A decoded model. Roots are grouped by tree depth, so a deep tree does not slow traversal of the others."""

    base_score: float
    roots: dict[int, np.ndarray]
    nodes: NodeArrays

    def output(self, features: np.ndarray) -> np.ndarray:
        """Predict from ``features[row, predictor]``. Rows whose decision path hits a missing value or node get NaN."""
        predictions = np.full(len(features), self.base_score)
        for depth, roots in self.roots.items():
            batch_size = max(1, _CELLS_PER_STEP // len(roots))
            for start in range(0, len(features), batch_size):
                batch = slice(start, start + batch_size)
                predictions[batch] += self.nodes.worth.take(
                    self._leaves(features[batch], roots, depth)
                ).sum(axis=1)
        return predictions

    def _leaves(
        self, features: np.ndarray, roots: np.ndarray, depth: int
    ) -> np.ndarray:
        nodes = self.nodes
        has_nan = np.isnan(features).any()
        row_offsets = np.arange(0, features.size, features.shape[1])[:, None]
        node_idx = np.broadcast_to(roots, (len(features), len(roots)))
        for _ in range(depth):
            value = features.take(nodes.predictor.take(node_idx) + row_offsets)
            if has_nan:
                node_idx = np.where(
                    np.isnan(value) & nodes.is_split.take(node_idx),
                    len(nodes.worth) - 1,
                    node_idx,
                )
            node_idx = nodes.right.take(node_idx) - (
                value < nodes.threshold.take(node_idx)
            )
        return node_idx


def decode_models(
    models: pa.StructArray, feature_names: Sequence[str]
) -> Iterator[Forest]:
    """Lazily decode models, resolving predictors to their indices in ``feature_names``.

    Decoding needs several times a model's size in memory, so models are batched by node count.
    """
    trees = pc.struct_field(models, "trees")
    node_counts = 2 * list_lengths(pc.struct_field(trees.flatten(), "predictors")) + 1
    batch_ids = (
        np.append(0, np.cumsum(node_counts))[np.cumsum(list_lengths(trees))]
        // _NODES_PER_STEP
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(models)]
    ):
        yield from _decode_model_batch(models[start:end], feature_names)


def _decode_model_batch(
    models: pa.StructArray, feature_names: Sequence[str]
) -> list[Forest]:
    trees = pc.struct_field(models, "trees")
    nodes, roots, split_counts = _decode_trees(trees.flatten(), feature_names)
    depths = np.ceil(np.log2(split_counts + 1)).astype(int)
    ends = np.cumsum(list_lengths(trees))
    by_model = zip(
        pc.struct_field(models, "base_score").to_pylist(),
        np.split(roots, ends),
        np.split(depths, ends),
    )
    return [
        Forest(
            base_score,
            {
                depth: model_roots[model_depths == depth]
                for depth in np.unique(model_depths)
            },
            nodes,
        )
        for base_score, model_roots, model_depths in by_model
    ]


def _decode_trees(
    trees: pa.StructArray, feature_names: Sequence[str]
) -> tuple[NodeArrays, np.ndarray, np.ndarray]:
    """Return the node arrays, along with each tree's root index and split count."""
    predictors, thresholds, leaves = (
        pc.struct_field(trees, name) for name in ("predictors", "thresholds", "leaves")
    )
    split_counts = list_lengths(predictors)
    node_counts = 2 * split_counts + 1
    roots = np.cumsum(node_counts) - node_counts
    tree_idx = np.repeat(np.arange(len(trees)), node_counts)
    local_idx = np.arange(len(tree_idx)) - roots[tree_idx]
    has_null_predictors = np.asarray(predictors.is_null())[tree_idx]

    def gather(list_array: pa.ListArray, flat: pa.Array, index: np.ndarray) -> pa.Array:
        lengths = list_lengths(list_array)
        is_missing = has_null_predictors | (index < 0) | (index >= lengths[tree_idx])
        offsets = (np.cumsum(lengths) - lengths)[tree_idx] + index
        return flat.take(
            pa.array(np.append(offsets, 0), mask=np.append(is_missing, True))
        )

    predictor = gather(
        predictors,
        pc.index_in(predictors.flatten(), pa.array(feature_names)),
        local_idx,
    )
    threshold = gather(thresholds, thresholds.flatten(), local_idx)
    is_split = np.asarray(predictor.is_valid()) & np.asarray(threshold.is_valid())
    nodes = NodeArrays(
        np.asarray(predictor.fill_null(0), np.intp),
        np.where(is_split, np.asarray(threshold), -np.inf),
        is_split,
        np.arange(len(is_split)) + is_split * (np.append(local_idx, 0) + 2),
        np.asarray(
            gather(leaves, leaves.flatten(), local_idx - split_counts[tree_idx])
        ),
    )
    return nodes, roots, split_counts


def to_registry_trees(
    names: Sequence[str],
    predictors: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> pa.Array:
    """Expand symmetric trees, given as one split per tree and level, into the registry's full binary trees."""
    nodes_per_level = 2 ** np.arange(predictors.shape[1])
    return _build_full_trees(
        names,
        predictors.repeat(nodes_per_level, axis=1),
        thresholds.repeat(nodes_per_level, axis=1),
        leaves,
    )


class QuantizerTree(NamedTuple):
    """A tree that quantizes a predictor to the nearest of ``2 ** depth`` multiples of ``step``, starting at zero."""

    predictor: str
    step: float
    depth: int

    def output(self, values: np.ndarray) -> np.ndarray:
        """Return the quantized predictor values."""
        return np.searchsorted(self._edges(), values, side="right") * self.step

    def as_trees(self) -> pa.Array:
        """Serialize the tree to the registry format."""
        strides = 2 ** np.arange(self.depth, 0, -1)
        thresholds = np.concatenate(
            [self._edges()[stride // 2 - 1 :: stride] for stride in strides]
        )[None]
        leaves = np.arange(2**self.depth)[None] * self.step
        return _build_full_trees(
            [self.predictor], np.zeros(thresholds.shape, int), thresholds, leaves
        )

    def _edges(self) -> np.ndarray:
        return (np.arange(1, 2**self.depth) - 0.5) * self.step


def _build_full_trees(
    names: Sequence[str],
    predictors: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> pa.Array:
    def to_list_array(flat: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, len(flat) // len(leaves), dtype=np.int32), flat
        )

    fields = {
        "predictors": pa.array(names).take(predictors.ravel()),
        "thresholds": pa.array(thresholds.ravel(), pa.float64()),
        "leaves": pa.array(leaves.ravel(), pa.float64()),
    }
    return pa.StructArray.from_arrays(
        [to_list_array(flat) for flat in fields.values()], list(fields)
    )
