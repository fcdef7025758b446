"""DuckDB statements for data quality queries."""

from gaugecast.queries.ingest_sql import parse_strict_date
from gaugecast.queries.inputs_sql import MEASURES, LATEST_DELIVERIES

_REQUEST_RANGES = {
    "flow_cfs": "0 AND 100000",
    "precip_mm": "0 AND 500",
    "tmax_c": "-60 AND 60",
    "tmin_c": "-60 AND 60",
}
_NULL_CHECKS = " ".join(
    f"WHEN avg(({column} IS NULL)::INT) FILTER (recency <= 365) > 0.01 THEN 'null_{column}'"
    for column in MEASURES
)

DAYS_WITH_DUPLICATES = f"""
SELECT * FROM ({LATEST_DELIVERIES}) JOIN (
    SELECT gauge_id, obs_date, sum(copies - 1) AS repeats
    FROM (SELECT gauge_id, obs_date, loaded_at, count(*) AS copies FROM daily_readings GROUP BY ALL) GROUP BY ALL
) USING (gauge_id, obs_date)
"""


def quality_verdicts(readings_sql: str) -> str:
    """Build a query for data quality results per gauge and ``check_date``.

    The input must include each day's duplicate count in ``repeats``.
    """
    return f"""
    WITH days AS (
        SELECT *, row_number() OVER newest_first AS recency, lag(obs_date) OVER newest_first AS next_date
        FROM ({readings_sql}) LEFT JOIN gauges USING (gauge_id)
        WINDOW newest_first AS (PARTITION BY gauge_id, check_date ORDER BY obs_date DESC)
    ), verdicts AS (
        SELECT gauge_id, check_date, count(*) AS n_rows, sum(repeats)::BIGINT AS duplicates,
            coalesce(sum(next_date - obs_date - 1), 0)::BIGINT AS missing_days,
            min(obs_date + 1) FILTER (next_date > obs_date + 1) AS first_missing,
            (check_date - max(obs_date))::INT AS stale_days,
            CASE WHEN n_rows < coalesce(max(min_rows), 25000) THEN 'row_count'
                WHEN duplicates > 0 THEN 'duplicate_dates'
                WHEN missing_days > 0 THEN 'missing_days'
                {_NULL_CHECKS}
                WHEN stale_days > 3 THEN 'stale'
                WHEN bool_or(flow_cfs < 0) THEN 'negative_flow'
                WHEN bool_or(flow_cfs > 100000) THEN 'flow_too_high'
                WHEN bool_or(tmax_c > 60 OR tmin_c < -60) THEN 'temperature' END AS failed_check
        FROM days GROUP BY gauge_id, check_date
    )
    SELECT gauge_id, check_date, failed_check IS NULL AS passed, failed_check, n_rows, duplicates, missing_days,
        first_missing, stale_days
    FROM verdicts
    """


QUALITY_VERDICTS = f"""
SELECT * EXCLUDE (check_date)
FROM ({quality_verdicts(f"SELECT *, DATE '2026-09-01' AS check_date FROM ({DAYS_WITH_DUPLICATES})")})
"""

CALENDAR_GAPS = """
WITH expected AS (
    SELECT gauge_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM daily_readings GROUP BY gauge_id
), missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date)::INT AS gap
    FROM expected ANTI JOIN daily_readings USING (gauge_id, obs_date)
)
SELECT gauge_id, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY gauge_id, gap
"""

NULL_SHARES = f"""
SELECT gauge_id, column_name, count(*) FILTER (recency <= 365) AS recent_rows,
    count(*) FILTER (recency <= 365 AND value IS NULL) AS recent_missing, recent_missing / recent_rows AS recent_share,
    avg((value IS NULL)::INT) AS record_share, recent_share > 0.01 AS failed
FROM (SELECT *, row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date DESC) AS recency FROM ({LATEST_DELIVERIES}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(MEASURES)}))
GROUP BY gauge_id, column_name
"""

RANGE_VIOLATIONS = f"""
WITH readings AS ({LATEST_DELIVERIES})
SELECT gauge_id, obs_date, 'negative_flow' AS rule, reading_id, flow_cfs AS bad_value FROM readings WHERE flow_cfs < 0
UNION ALL SELECT gauge_id, obs_date, 'flow_too_high', reading_id, flow_cfs FROM readings WHERE flow_cfs > 100000
UNION ALL SELECT gauge_id, obs_date, 'tmax_too_high', reading_id, tmax_c FROM readings WHERE tmax_c > 60
UNION ALL SELECT gauge_id, obs_date, 'tmin_too_low', reading_id, tmin_c FROM readings WHERE tmin_c < -60
"""

REQUEST_OBSERVATIONS = """
SELECT request_id, (generate_subscripts(observations, 1) - 1)::INT AS observation_no,
    unnest(observations, recursive := true)
FROM (SELECT DISTINCT ON (request_id) * FROM forecast_requests)
"""

REQUEST_VIOLATIONS = f"""
WITH observations AS ({REQUEST_OBSERVATIONS})
SELECT DISTINCT request_id, -1 AS observation_no, 'observations' AS field, 'too_short' AS problem
FROM forecast_requests WHERE observations IS NULL OR len(observations) < 31
UNION ALL
SELECT request_id, observation_no, 'obs_date', if(obs_date IS NULL, 'missing', 'bad_date')
FROM observations WHERE {parse_strict_date("obs_date")} IS NULL
""" + "".join(
    f"""
    UNION ALL
    SELECT request_id, observation_no, '{field}', if({field} IS NULL OR isnan({field}), 'missing', 'out_of_range')
    FROM observations WHERE ({field} BETWEEN {bounds}) IS NOT TRUE
    """ for field, bounds in _REQUEST_RANGES.items()
)
