"""Tests for ingestion, merging, compaction and pagination."""

import random
from datetime import date

import pytest

from gaugecast.operators.paging import summarize_page_chains
from gaugecast.queries import ingest as queries
from gaugecast.queries.ingest_sql import PAGE_CHAINS
from gaugecast.queries.streams import stream_ingest_pages
from tests import builders as make
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def landed(workspace):
    records = [
        {"time": day, "value": "70"}
        for day in ("2026-08-29", "2026-08-30", "2026-08-31", "someday")
    ]
    weather = make.weather_payload(["2026-08-30"], [9], [20], [10])
    # The truncated payloads are synthetic test data.
    return workspace(
        daily_readings=make.gauge_readings(1, 5, precip_mm=1.0),
        flow_pages=[
            make.flow_page(1, 7, make.flow_payload(records)),
            make.flow_page(1, 6, '{"features": ['),
        ],
        weather_responses=[
            make.weather_response(1, weather),
            make.weather_response(1, "{"),
        ],
    )


def test_all_queries_parse_json_with_duplicate_keys(spark, workspace):
    def add_duplicate_key(payload: str) -> str:
        return '{"type": "a", "type": "a", ' + payload[1:]

    ws = workspace(
        flow_pages=[
            make.flow_page(
                1,
                1,
                add_duplicate_key(
                    make.flow_payload([{"time": "2026-08-31", "value": "60"}])
                ),
            )
        ],
        weather_responses=[
            make.weather_response(
                1,
                add_duplicate_key(
                    make.weather_payload(["2026-08-31"], [0.1], [25], [15])
                ),
            )
        ],
    )
    for query in (
        queries.flatten_flow_pages,
        queries.ingest_daily_table,
        stream_ingest_pages,
    ):
        assert [row.flow_cfs for row in query(spark, ws.input_dir).collect()] == [60]
    assert [
        row.precip_mm
        for row in queries.unzip_weather_responses(spark, ws.input_dir).collect()
    ] == [0.1]
    assert queries.follow_page_chains(spark, ws.input_dir).first().complete
    assert [
        row.verdict
        for row in queries.source_schema_check(spark, ws.input_dir).collect()
    ] == ["ok", "ok"]


@pytest.mark.parametrize("short_chain_links", [12, 256])
def test_traversal_strategies_agree_on_long_chains_cycles_and_branches(
    workspace, short_chain_links
):
    rng = random.Random(5)
    hrefs = [None, "", *"abcdefgh"]
    chain = [
        make.flow_page(
            1, 0, make.flow_payload([{}], f"p{i + 1}"), f"p{i}" if i else None
        )
        for i in range(150)
    ]
    random_pages = [
        make.flow_page(
            1,
            fetch_id,
            make.flow_payload([{}] * rng.randrange(3), rng.choice(hrefs)),
            rng.choice(hrefs),
        )
        for fetch_id in range(1, 30)
        for _ in range(fetch_id)
    ]
    ws = workspace(flow_pages=chain + random_pages + random_pages[::3])
    actual_df = summarize_page_chains(ws.input("flow_pages"), short_chain_links)
    assert_same_rows(actual_df.toArrow(), run_sql(ws.input_dir, PAGE_CHAINS))
    assert actual_df.filter("fetch_id = 0").first().max_depth == 150
