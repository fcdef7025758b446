"""Score each gauge's feature rows with its registered models.

The registry grows with the number of gauges, and joining a model to every row would duplicate its trees once per day.
Instead, each model is joined only to the first row of its group, and each task streams through its sorted partition,
decoding every model once. Rows from the feature windows are already partitioned and sorted this way, so they need no
additional shuffle or sort.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from gaugecast.functions.labels import first_matching_label, explode_rows
from gaugecast.functions.numbers import finite_or_null
from gaugecast.functions.skill import ERROR, SE_MODEL, SE_PERSISTENCE, STRICT_METRICS
from gaugecast.kernels.columns import list_lengths
from gaugecast.kernels.forest import decode_models
from gaugecast.operators.features import (
    PERSISTENCE,
    PREDICTORS,
    TARGET,
    missing_predictors_expr,
    get_latest_predictors,
    compute_predictors_where,
)
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    project,
    repartition_for_compute,
    top_n_per_key,
)
from gaugecast.session import with_default_conf

MODEL_ID_COLUMNS = ("run_id", "model_version")
MODEL_COLUMNS = (*MODEL_ID_COLUMNS, "base_score", "trees")
SCORE_ERRORS = {"error": ERROR, "se_model": SE_MODEL, "se_persistence": SE_PERSISTENCE}
FORECAST_CFS = finite_or_null("expm1(prediction)")
VERSIONS_PER_GROUP = 16
HOLDOUT_SLICES = 64
# A 300-tree model takes about 0.5 MB per row.
MODELS_PER_TASK = 128
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def repartition_for_scoring(readings: DataFrame, n_models: int) -> DataFrame:
    """Repartition readings by gauge into enough partitions that each scoring task sorts only a few models."""
    return repartition_for_compute(
        readings, GAUGE_KEYS, least_tasks=-(-n_models // MODELS_PER_TASK)
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for actions run in this context, as each batch is copied several times off-heap."""
    return with_default_conf(spark, _SMALL_ARROW_BATCH_CONF, exclusive=False)


def apply_models(
    features: DataFrame,
    models: DataFrame,
    passthrough_columns: Sequence[str],
    by: Sequence[str] = GAUGE_KEYS,
) -> DataFrame:
    """Score every row with each model that matches it on the ``by`` join keys.

    Returns the ``passthrough_columns``, the model's ``run_id`` and ``model_version``, and ``prediction`` in log flow
    (null if non-finite). A row with no matching model is returned once, with nulls.
    """
    passthrough_columns, predictor_names = list(passthrough_columns), [
        name for name in PREDICTORS if name in features.columns
    ]
    model_exprs = {f"model_{column}": column for column in by} | {
        "models": f"array(struct({', '.join(MODEL_COLUMNS)}))"
    }
    # Generator output has no known partitioning, so Spark shuffles the models to match the features, not the reverse.
    models = models.selectExpr(explode_rows(model_exprs))
    assembled = project(
        features,
        *dict.fromkeys([*by, "obs_date", *passthrough_columns]),
        inputs=f"array({', '.join(predictor_names)})",
    )
    assembled = derive_columns(
        assembled,
        place=f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY obs_date)",
    )
    join_condition = F.expr(
        " AND ".join([*(f"{column} = model_{column}" for column in by), "place = 1"])
    )
    # Force a sort-merge join: trees compress so well that Spark would underestimate a large registry and broadcast it.
    joined = assembled.join(
        models.hint("merge"), join_condition, "left"
    ).sortWithinPartitions(*by)
    # Spark's Arrow writer takes quadratic time on consecutive null arrays, but not on empty ones.
    joined = project(
        joined,
        *dict.fromkeys([*by, *passthrough_columns]),
        "place",
        "inputs",
        models="coalesce(models, array())",
    )

    schema = StructType(
        [features.schema[column] for column in passthrough_columns]
    ).toNullable()
    schema = (
        schema.add("run_id", StringType())
        .add("model_version", LongType())
        .add("prediction", DoubleType())
    )
    return joined.mapInArrow(
        lambda batches: _score_batches(
            batches, predictor_names, passthrough_columns, by
        ),
        schema,
    )


def _group_starts(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(batch[column][1:], batch[column][:-1]).fill_null(True))
        for column in by
    ]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches at group boundaries, since a group's models may be attached to any of its rows."""
    buffered = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        if last_group_start := _group_starts(combined, by)[-1]:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    predictor_names: list[str],
    passthrough_columns: list[str],
    by: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_groups(batches, by):
        feature_matrix = np.asarray(batch["inputs"].flatten(), float).reshape(
            len(batch), -1
        )
        models, n_models = batch["models"].flatten(), list_lengths(batch["models"])
        decoded_models = zip(
            *(models.field(name).to_pylist() for name in MODEL_ID_COLUMNS),
            decode_models(models, predictor_names),
        )
        chunks = []
        for start, end in pairwise([*_group_starts(batch, by), len(batch)]):
            # The join duplicates a group's first row for each of its models, so keep only one copy.
            model_offsets = np.flatnonzero(n_models[start:end])
            group_indices = np.delete(np.arange(start, end), model_offsets[1:])
            for run_id, version, forest in list(
                islice(decoded_models, len(model_offsets))
            ) or [(None, None, None)]:
                predictions = (
                    forest.output(feature_matrix[group_indices])
                    if forest
                    else np.full(len(group_indices), np.nan)
                )
                chunks.append((group_indices, run_id, version, predictions))
        row_indices, run_ids, versions, chunk_predictions = zip(*chunks)
        chunk_indices = np.arange(len(chunks)).repeat(list(map(len, row_indices)))
        predictions = np.concatenate(chunk_predictions)
        scored = batch.select(passthrough_columns).take(np.concatenate(row_indices))
        scored = scored.append_column(
            "run_id", pa.array(run_ids, pa.string()).take(chunk_indices)
        )
        scored = scored.append_column(
            "model_version", pa.array(versions, pa.int64()).take(chunk_indices)
        )
        yield scored.append_column(
            "prediction", pa.array(predictions, mask=~np.isfinite(predictions))
        )


def score_features(
    features: DataFrame, models: DataFrame, by: Sequence[str] = GAUGE_KEYS
) -> DataFrame:
    """Return the prediction, actual, baseline and errors for every feature row and each matching model."""
    labeled = derive_columns(features, actual=TARGET, persistence=PERSISTENCE)
    scored = apply_models(
        labeled, models, [*GAUGE_DAY_KEYS, "actual", "persistence"], by
    ).filter("run_id IS NOT NULL")
    return project(
        scored,
        *GAUGE_DAY_KEYS,
        *MODEL_ID_COLUMNS,
        "prediction",
        "actual",
        "persistence",
        **SCORE_ERRORS,
    )


def score_as_served(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each feature row with the version in its ``served`` column. Unregistered versions give null predictions."""
    labeled = derive_columns(
        compute_predictors_where(readings, "served IS NOT NULL"),
        actual=TARGET,
        persistence=PERSISTENCE,
    )
    by = ["gauge_id", "served"]
    passthrough_columns = [*GAUGE_DAY_KEYS, "served", "actual", "persistence"]
    models = top_n_per_key(
        derive_columns(versions, served="model_version"), by, "run_id DESC", 1
    )
    return derive_columns(
        apply_models(labeled.filter("complete"), models, passthrough_columns, by),
        model_version="served",
        **SCORE_ERRORS,
    )


def holdout_metrics(holdout: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute the metrics of every version on its gauge's holdout set.

    A gauge's versions are distributed across tasks in blocks, and a salted join replicates its holdout to each block.
    """
    group_keys = ["gauge_id", "block"]
    versions = derive_columns(versions, block=f"model_version div {VERSIONS_PER_GROUP}")
    blocks = derive_columns(
        versions.select(*group_keys).distinct(),
        slice=f"explode(sequence(0, {HOLDOUT_SLICES - 1}))",
    )
    replicated_holdout = derive_columns(
        holdout, slice=f"pmod(unix_date(obs_date), {HOLDOUT_SLICES})"
    ).join(blocks, ["gauge_id", "slice"])
    return version_metrics(score_features(replicated_holdout, versions, group_keys))


def version_metrics(scored: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, NSE and PI per gauge and model. All are null if the model has any non-finite prediction."""
    return aggregate(
        scored,
        ["gauge_id", *MODEL_ID_COLUMNS],
        n_test="count(*)",
        nonfinite_predictions="count_if(prediction IS NULL)",
        **STRICT_METRICS,
    )


def find_unscored_gauges(
    gauges: DataFrame, champions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the gauges that a scoring run skipped, with the reason for each."""
    unscored = (
        gauges.select("gauge_id")
        .distinct()
        .join(scores.select("gauge_id").distinct(), GAUGE_KEYS, "left_anti")
    )
    reason = first_matching_label({"no_champion": "run_id IS NULL"}, "no_rows_in_span")
    return project(
        unscored.join(champions.select("gauge_id", "run_id"), GAUGE_KEYS, "left"),
        "gauge_id",
        reason=reason,
    )


def next_day_forecasts(readings: DataFrame, champions: DataFrame) -> DataFrame:
    """Return each gauge's next-day flow forecast, or the reason it is unavailable."""
    latest_features = derive_columns(
        get_latest_predictors(readings),
        as_of_date="obs_date",
        missing_predictors=missing_predictors_expr(),
    )
    scored = apply_models(
        latest_features,
        champions,
        ["gauge_id", "as_of_date", "ready", "missing_predictors"],
    )
    failure_conditions = {
        "incomplete_history": "NOT ready",
        "no_model": "run_id IS NULL",
        "nonfinite": f"{FORECAST_CFS} IS NULL",
    }
    return project(
        scored,
        "gauge_id",
        "as_of_date",
        outcome=first_matching_label(failure_conditions, "ok"),
        predicted_flow_cfs=f"if(ready, {FORECAST_CFS}, NULL)",
        run_id="run_id",
        missing_predictors="missing_predictors",
    )
