"""Tests that incremental runs match a full recompute, even with late or out-of-order input."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
from gaugecast.plans.workspace import Workspace
from gaugecast.queries.ingest_sql import MERGED_READINGS
from gaugecast.queries.quality_sql import QUALITY_VERDICTS
from tests import builders as make
from tests.comparing import assert_same_rows, run_sql

INCREMENTAL_ID_COLUMNS = {"daily_readings": "reading_id", "prediction_log": "score_id"}


def incremental_workspace(spark, input_dir: str, tmp_path) -> Workspace:
    return Workspace(
        spark,
        input_dir,
        str(tmp_path / "output"),
        other_input_dirs=dict.fromkeys(INCREMENTAL_ID_COLUMNS, str(tmp_path)),
    )


def append_input_batch(ws: Workspace, batch_index: int) -> None:
    """Append one of three interleaved batches to each incremental input.

    Each batch spans the full ID range, so later batches include IDs lower than those already processed.
    """
    for name, id_column in INCREMENTAL_ID_COLUMNS.items():
        table = pq.read_table(f"{ws.input_dir}/{name}.parquet")
        make.append_input_file(
            ws.other_input_dirs[name],
            name,
            table.take(pc.sort_indices(table[id_column])[batch_index::3]),
        )


def assert_matches_full_recompute(
    actual_df, input_dir: str, sql: str, *ignored_columns: str
) -> None:
    expected = run_sql(input_dir, sql).drop_columns(list(ignored_columns))
    assert_same_rows(actual_df.select(expected.column_names).toArrow(), expected)


def test_only_new_and_replaced_files_are_pending(workspace):
    ws = workspace(daily_readings=make.gauge_readings(1, 3))
    ws.deliveries("daily_readings", "reading_history").acknowledge()
    assert not ws.deliveries("daily_readings", "reading_history") and ws.deliveries(
        "daily_readings", "replay_landing"
    )
    make.append_input_file(ws.input_dir, "daily_readings", make.gauge_readings(2, 2))
    pending = ws.deliveries("daily_readings", "reading_history")
    assert [row.gauge_id for row in pending.rows().collect()] == [2, 2]
    pending.acknowledge()
    (path,) = (file.removeprefix("file:") for file in pending.new_files.values())
    pq.write_table(pq.read_table(path).slice(1), path)
    assert ws.deliveries("daily_readings", "reading_history").rows().count() == 1
