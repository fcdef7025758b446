"""Train one model per gauge.

Rivers behave differently and a gauge's history fits in a single task, so each gauge is trained independently. Spark
distributes the gauges across tasks. No synchronisation is needed between trees, and a failed task retrains only its
own gauges.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugecast.config import TreeSettings
from gaugecast.kernels.boosting import Sample, boost
from gaugecast.kernels.columns import to_matrix, group_batches_by_key
from gaugecast.kernels.forest import QuantizerTree, to_registry_trees
from gaugecast.operators.features import PERSISTENCE, TARGET, predictors_from_schema
from gaugecast.operators.trials import SETTING_COLUMNS
from gaugecast.relational import (
    GAUGE_KEYS,
    derive_columns,
    project,
    repartition_for_compute,
)
from gaugecast.sources.inputs import MODEL_SCHEMA, HYPERPARAMS_SCHEMA

FITTED_MODEL_SCHEMA = (
    f"gauge_id BIGINT, n_train BIGINT, {HYPERPARAMS_SCHEMA}, {MODEL_SCHEMA}"
)
# The persistence baseline (tomorrow equals today) encoded as a tree. Accurate to a third of a percent up to 360,000 cfs.
PERSISTENCE_TREE = QuantizerTree(PERSISTENCE, step=1 / 160, depth=11)
_GAUGES_PER_FIT = 64
_ROWS_PER_FIT = 16_000


def residual_target(rows: pa.Table, settings: TreeSettings) -> np.ndarray:
    """Return the training target, minus the persistence tree's output if boosting starts from that baseline."""
    target = rows[TARGET].to_numpy()
    return (
        target - PERSISTENCE_TREE.output(rows[PERSISTENCE].to_numpy())
        if settings.from_persistence
        else target
    )


def fit_models(
    train_df: DataFrame,
    settings: TreeSettings,
    overrides: DataFrame | None = None,
    extra_keys: Sequence[str] = (),
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per gauge and return it in registry format, with its predictor names and hyperparameters.

    ``overrides`` may hold one row of hyperparameters per gauge; its non-null values take precedence over ``settings``.
    ``extra_keys`` lists integer grouping columns that split a gauge's rows into several models.
    ``passthrough`` lists integer columns that must be constant within each model's rows. Both sets of columns are
    included in the output, because joining them to the models afterwards would shuffle and sort every tree.
    """
    predictor_names = predictors_from_schema(
        train_df.drop(*extra_keys, *passthrough).schema
    )
    keys = [*GAUGE_KEYS, *extra_keys]
    output_ddl = ", ".join(
        [
            FITTED_MODEL_SCHEMA,
            *(f"{column} BIGINT" for column in (*extra_keys, *passthrough)),
        ]
    )
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gauges in batch_gauges_for_fitting(group_batches_by_key(batches, keys)):
            gauges_by_settings = defaultdict(list)
            for rows in gauges:
                sorted_rows = rows.sort_by("obs_date", null_placement="at_start")
                gauges_by_settings[
                    replace(
                        settings, **json.loads(rows["overrides"][0].as_py() or "{}")
                    )
                ].append(sorted_rows)
            for group_settings, group in gauges_by_settings.items():
                yield from _fit_gauge_batch(
                    group,
                    [*keys, *passthrough],
                    predictor_names,
                    group_settings,
                    schema,
                )

    input_df = train_df.selectExpr(
        *keys, *passthrough, "obs_date", *predictor_names, TARGET
    )
    if overrides is None:
        input_df = derive_columns(input_df, overrides="string(NULL)")
    else:
        json_expr = f"to_json(struct({', '.join(SETTING_COLUMNS)}), map('ignoreNullFields', 'true'))"
        input_df = input_df.join(
            project(overrides, "gauge_id", overrides=json_expr), GAUGE_KEYS, "left"
        )
    # Sort by key only: Spark loses track of the date ordering after a join and would re-sort all rows to restore it.
    return (
        repartition_for_compute(input_df, keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(fit_partition, output_ddl)
    )


def batch_gauges_for_fitting(
    gauges: Iterable[pa.Table], max_gauges: int = _GAUGES_PER_FIT
) -> Iterator[list[pa.Table]]:
    """Yield batches of gauges, limited by gauge and row count, so short histories amortise the per-tree overhead."""
    batch = []
    for rows in gauges:
        if batch and (
            len(batch) == max_gauges or sum(map(len, batch)) + len(rows) > _ROWS_PER_FIT
        ):
            yield batch
            batch = []
        batch.append(rows)
    if batch:
        yield batch


def _fit_gauge_batch(
    gauges: Sequence[pa.Table],
    keys: Sequence[str],
    predictor_names: Sequence[str],
    settings: TreeSettings,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    samples = [
        Sample(
            to_matrix(rows, predictor_names),
            residual_target(rows, settings),
            [settings],
        )
        for rows in gauges
    ]
    predictors, thresholds, leaves = (
        np.concatenate(part, axis=1) for part in zip(*boost(samples, [settings]))
    )
    base_trees = [PERSISTENCE_TREE.as_trees()] if settings.from_persistence else []
    for i, rows in enumerate(gauges):
        model = {
            **{key: rows[key][0].as_py() for key in keys},
            "n_train": len(rows),
            **{column: getattr(settings, column) for column in SETTING_COLUMNS},
            "base_score": samples[i].base_score,
            "predictor_names": predictor_names,
        }
        trees = pa.concat_arrays(
            [
                *base_trees,
                to_registry_trees(
                    predictor_names, predictors[i], thresholds[i], leaves[i]
                ),
            ]
        )
        trees = pa.ListArray.from_arrays([0, len(trees)], trees)
        yield pa.record_batch(
            {column: [value] for column, value in model.items()} | {"trees": trees},
            schema=schema,
        )


def with_run_metadata(
    models: DataFrame, label: str, version_expr: str = "1L"
) -> DataFrame:
    """Add ``model_version`` and a deterministic ``run_id`` derived only from the label and the gauge id."""
    return derive_columns(
        models, model_version=version_expr, run_id=f"md5('{label}/' || gauge_id)"
    )
