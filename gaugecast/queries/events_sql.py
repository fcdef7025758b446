"""DuckDB reference SQL for the extreme flow queries."""

from gaugecast.queries.inputs_sql import CURRENT_READINGS
from gaugecast.queries.skill_sql import ROLLING_PI


def flow_anomalies(daily_sql: str) -> str:
    """Build SQL that flags daily flows above the 99th percentile for the same season in the previous ten years."""
    return f"""
    WITH flows AS (SELECT gauge_id, obs_date, flow_cfs FROM ({daily_sql}) WHERE flow_cfs IS NOT NULL), seasons AS (
        SELECT *, (dayofyear(obs_date) - 1 + unnest(range(-7, 8)) + 365) % 365 + 1 AS day_of_year FROM flows
    )
    SELECT s.gauge_id, s.obs_date, s.flow_cfs, count(r.flow_cfs) AS n_reference,
        CASE WHEN n_reference >= 30 THEN round(quantile_cont(r.flow_cfs, 0.99), 9) END AS seasonal_p99,
        coalesce(s.flow_cfs > seasonal_p99, false) AS is_anomaly, s.flow_cfs / nullif(seasonal_p99, 0) AS times_p99
    FROM seasons s LEFT JOIN flows r ON r.gauge_id = s.gauge_id AND dayofyear(r.obs_date) = s.day_of_year
        AND r.obs_date < s.obs_date AND r.obs_date >= s.obs_date - INTERVAL 10 YEAR
    GROUP BY s.gauge_id, s.obs_date, s.flow_cfs
    """


FLOW_ANOMALIES = flow_anomalies(CURRENT_READINGS)

FLOOD_EVENTS = f"""
SELECT gauge_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_days,
    first(obs_date ORDER BY flow_cfs DESC, obs_date) AS peak_date, max(flow_cfs) AS peak_flow_cfs,
    first(seasonal_p99 ORDER BY flow_cfs DESC, obs_date) AS peak_seasonal_p99
FROM (SELECT *, obs_date - row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date)::INT AS spell
    FROM ({FLOW_ANOMALIES}) WHERE is_anomaly)
GROUP BY gauge_id, spell
"""

FLOOD_DECISIONS = f"""
SELECT gauge_id, days.obs_date, flow_cfs, seasonal_p99, is_anomaly, pi,
    CASE WHEN pi IS NULL THEN 'insufficient_history' WHEN pi < 0 THEN 'performance_drift' WHEN is_anomaly THEN 'anomaly'
        ELSE 'ok' END AS status,
    CASE status WHEN 'performance_drift' THEN 'retrain' WHEN 'anomaly' THEN 'flag_only' ELSE 'none' END AS action
FROM ({FLOW_ANOMALIES}) days ASOF LEFT JOIN ({ROLLING_PI}) USING (gauge_id, obs_date)
WHERE days.obs_date BETWEEN '2026-06-26' AND '2026-07-12'
"""
