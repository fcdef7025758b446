"""Tests for the vectorized kernels against reference implementations."""

import tracemalloc
from datetime import date
from math import nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from gaugecast.kernels.columns import group_batches_by_key
from gaugecast.kernels.forest import QuantizerTree, decode_models
from gaugecast.kernels.samples import sample_indices, rank_values, compute_psi
from tests import brute_force
from tests.builders import arrow_schema, date_range

TIED_VALUES_STRATEGY = some.lists(
    some.sampled_from([0.0, -0.0, 0.1, 0.3, 0.1 + 0.2, 12.0, -3.5, 999999.0]),
    min_size=1,
)


def optional_list(*elements):
    return some.none() | some.lists(some.sampled_from(elements), max_size=8)


TREE_STRATEGY = some.none() | some.fixed_dictionaries(
    {
        "predictors": optional_list("a", "b", "a", "b", "unknown", None),
        "thresholds": optional_list(0.0, 1.0, 1.5, nan, None),
        "leaves": optional_list(1.0, 10.0, 100.0, nan, None),
    }
)
MODEL_STRATEGY = some.fixed_dictionaries(
    {"base_score": some.just(0.5), "trees": some.lists(TREE_STRATEGY, max_size=2)}
)


def decode_model_dicts(models: list[dict], feature_names: list[str]):
    return decode_models(
        pa.array(models, pa.struct(arrow_schema("model_versions"))), feature_names
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(some.lists(MODEL_STRATEGY, max_size=3))
def test_malformed_models_predict_nan_only_for_affected_rows(models):
    features = np.array(
        [[a, b] for a in (-1, 0, 1, 2, nan) for b in (-1, 1.2, 2, nan)], float
    )
    for model, forest in zip(
        models, decode_model_dicts(models, ["a", "b"]), strict=True
    ):
        expected = [
            brute_force.predict_row(model, {"a": a, "b": b})
            for a, b in features.tolist()
        ]
        np.testing.assert_allclose(forest.output(features), expected)


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(TIED_VALUES_STRATEGY, TIED_VALUES_STRATEGY)
def test_psi_of_heavily_tied_samples(reference, current):
    distinct_values, ranks = rank_values(np.array([*reference, nan, *current, nan]))
    samples = (
        np.sort(sample)[None] for sample in np.split(ranks, [len(reference) + 1])
    )
    assert compute_psi(distinct_values, *samples).psi[0] == pytest.approx(
        brute_force.psi(reference, current)
    )


@pytest.fixture(scope="module")
def patchy_record() -> dict[date, float]:
    rng = np.random.default_rng(1)
    days = [
        day
        for day in date_range(4900, date(2025, 3, 9))
        if rng.random() < 0.9 or day.day in (1, 28, 29, 31)
    ]
    del days[2000:2200]
    return {
        day: nan if rng.random() < 0.03 else round(rng.gamma(2, 9), 1) for day in days
    }


def test_samples_have_no_duplicates_and_uniform_prefixes():
    samples = sample_indices(
        np.random.default_rng(0), population=10, size=6, count=20_000
    )
    assert all(len(set(sample)) == 6 for sample in samples.tolist())
    np.testing.assert_allclose(
        np.bincount(samples[:, :2].ravel()) / 40_000, 0.1, atol=0.006
    )


def test_groups_batches_by_composite_key():
    batches = pa.table({"gauge_id": [1, 1, 1, 2], "part": [1, 2, 2, 2]}).to_batches(
        max_chunksize=2
    )
    assert [
        len(table) for table in group_batches_by_key(batches, ["gauge_id", "part"])
    ] == [1, 2, 1]


def test_groups_by_gauge_across_batch_boundaries():
    batches = [
        pa.record_batch({"gauge_id": pa.array(ids, pa.int64())})
        for ids in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [
        table["gauge_id"].to_pylist() for table in group_batches_by_key(batches)
    ] == [[1, 1], [2, 2, 2], [3]]


def make_training_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    features = np.random.default_rng(seed).uniform(-1, 1, (6, n_rows)).round(1)
    return features, features[0] + np.abs(features[1]) + (features[2] > 0) * features[3]


def test_quantizer_exported_as_standard_tree_rounds_its_predictor():
    quantizer = QuantizerTree("a", step=0.5, depth=3)
    values = [-9, 0, 0.24, 0.25, 1.1, 2.75, 3.4, 99]
    model = {"base_score": 0.0, "trees": quantizer.as_trees().to_pylist()}
    predictions = [brute_force.predict_row(model, {"a": value}) for value in values]
    assert (
        predictions
        == quantizer.output(np.array(values)).tolist()
        == [0, 0, 0, 0.5, 1, 3, 3.5, 3.5]
    )


def test_decoding_peak_memory_does_not_scale_with_model_count():
    trees = QuantizerTree("a", step=1.0, depth=13).as_trees().to_pylist()
    peak_bytes = []
    for n_models in (8, 64):
        models = [{"base_score": float(i), "trees": trees} for i in range(n_models)]
        batch = pa.array(models, pa.struct(arrow_schema("model_versions")))
        tracemalloc.start()
        outputs = [
            forest.output(np.array([[7.0]]))[0]
            for forest in decode_models(batch, ["a"])
        ]
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert outputs == list(range(7, 7 + n_models))
    assert peak_bytes[1] < 2 * peak_bytes[0]
