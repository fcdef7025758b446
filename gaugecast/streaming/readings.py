"""Streaming jobs for incoming flow pages and daily reading loads."""

from pyspark.sql import DataFrame

from gaugecast.functions.dates import in_date_range
from gaugecast.functions.windows import OVER_GAUGE_BY_DATE, OVER_FULL_HISTORY
from gaugecast.operators.documents import (
    parse_flow_pages,
    unusable_documents,
    wanted_records,
)
from gaugecast.operators.features import HISTORY_ROWS, with_predictors
from gaugecast.operators.quality import (
    GAUGE_LOAD_KEY,
    delivery_bitmaps,
    load_counts,
    merge_bitmaps,
)
from gaugecast.operators.readings import (
    MEASURES,
    PROVENANCE_COLUMNS,
    with_finite_measures,
)
from gaugecast.operators.spans import prune_to_latest_days
from gaugecast.plans.workspace import Workspace
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    derive_columns,
    latest_per_key,
    top_n_per_key,
)
from gaugecast.session import cached, run_concurrently
from gaugecast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_input_stream,
    run_stream,
)
from gaugecast.streaming.tails import compute_updated_tails, tail_entry_expr


def stream_daily_flows(ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
    """Upsert incoming pages into ``daily_flows``. The table resolves conflicts by page, so the stream is stateless."""
    flows_table = ws.table("daily_flows")

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(parse_flow_pages(batch)) as pages:
            records = wanted_records(pages, ws.input("gauges"), ws.config.quality)
            run_concurrently(
                ws.spark,
                lambda: flows_table.upsert(
                    latest_per_key(records, GAUGE_DAY_KEYS, "page_id", "record_no"), tag
                ),
                lambda: ws.table("quarantined_pages").upsert(
                    unusable_documents(pages), tag
                ),
            )

    run_stream(
        ws, "pages", read_input_stream(ws, "flow_pages", pace), process_batch, pace
    )
    return flows_table.read().drop("record_no")


def follow_loads(ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
    """Update ``load_checks`` as loads arrive. ``load_bitmaps`` tracks which deliveries have been counted."""
    bitmaps_table = ws.table("load_bitmaps")
    checks_table = ws.table("load_checks")

    def process_batch(batch: DataFrame, tag: str) -> None:
        with cached(delivery_bitmaps(batch, ws.config.quality)) as bitmaps:
            if bitmaps_table.exists():
                # Use literal date bounds so predicate pushdown can skip files outside the batch's load dates.
                predicate = in_date_range(
                    "load_date",
                    *bitmaps.selectExpr("min(load_date)", "max(load_date)").first(),
                )
                existing = (
                    bitmaps_table.read()
                    .filter(predicate)
                    .join(bitmaps, GAUGE_LOAD_KEY, "left_semi")
                )
                bitmaps = merge_bitmaps(bitmaps.unionByName(existing))
            checks_table.upsert(load_counts(bitmaps_table.upsert(bitmaps, tag)), tag)

    run_stream(
        ws,
        "loads",
        read_input_stream(ws, "daily_readings", pace).drop(*PROVENANCE_COLUMNS),
        process_batch,
        pace,
    )
    return checks_table.read()


def follow_features(ws: Workspace, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
    """Update each gauge's latest predictors in ``latest_features`` from new, late and revised readings."""
    features_table = ws.table("latest_features")

    def select_latest(df: DataFrame) -> DataFrame:
        return top_n_per_key(
            latest_per_key(df, GAUGE_DAY_KEYS, "reading_id"),
            GAUGE_KEYS,
            "obs_date DESC",
            HISTORY_ROWS,
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        history = derive_columns(
            compute_updated_tails(
                features_table, prune_to_latest_days(batch, HISTORY_ROWS), select_latest
            ),
            tail=f"collect_list({tail_entry_expr(batch)}) {OVER_FULL_HISTORY}",
            as_of_date=f"if(lead(obs_date) {OVER_GAUGE_BY_DATE} IS NULL, obs_date, NULL)",
        )
        features_table.upsert(
            with_predictors(history).filter("as_of_date IS NOT NULL"), tag
        )

    readings = read_input_stream(ws, "daily_readings", pace).selectExpr(
        *GAUGE_DAY_KEYS, "reading_id", *MEASURES
    )
    run_stream(ws, "features", with_finite_measures(readings), process_batch, pace)
    return features_table.read().drop("tail")
