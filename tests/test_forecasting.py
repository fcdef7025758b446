"""Tests for serving forecast requests and scoring date ranges."""

from datetime import date

from gaugecast.operators.requests import score_requests
from gaugecast.plans.workspace import Workspace
from gaugecast.queries.forecast_sql import REQUEST_RESPONSES
from tests.comparing import assert_same_rows, run_sql


def test_salting_skewed_gauge_does_not_change_responses(spark, network):
    ws = Workspace.scratch(spark, network)
    responses_df = score_requests(
        ws.input("forecast_requests"), ws.champions(), requests_per_group=2
    )
    assert_same_rows(
        responses_df.drop("received_at").toArrow(), run_sql(network, REQUEST_RESPONSES)
    )
