"""DuckDB reference SQL for the exploratory queries."""

from gaugecast.queries.features_sql import FEATURE_MATRIX
from gaugecast.queries.inputs_sql import CURRENT_READINGS, log_flow


def _bin_columns(alias: str, value_expr: str, n_bins: int) -> str:
    min_expr = f"min({value_expr}) OVER together"
    max_expr = f"max({value_expr}) OVER together"
    return f"""
    {min_expr} - if({min_expr} = {max_expr}, 0.5, 0) AS {alias}_lo, {max_expr} + if({min_expr} = {max_expr}, 0.5, 0) AS {alias}_hi,
    least(floor(round({n_bins} * ({value_expr} - {alias}_lo) / ({alias}_hi - {alias}_lo), 9)), {n_bins - 1})::INT AS {alias}
    """


RECORD_OVERVIEW = f"""
SELECT gauge_id, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(*) - count(flow_cfs) AS null_flow, count(*) - count(precip_mm) AS null_precip, min(flow_cfs) AS min_flow,
    median(flow_cfs) AS median_flow, avg(flow_cfs) AS mean_flow, max(flow_cfs) AS max_flow,
    count(*) FILTER (approval_status = 'Provisional') AS provisional_rows,
    min(obs_date) FILTER (approval_status = 'Provisional') AS provisional_from,
    max(obs_date) FILTER (approval_status = 'Provisional') AS provisional_to
FROM ({CURRENT_READINGS}) GROUP BY ALL
"""

LABEL_COUNTS = f"""
SELECT gauge_id, column_name, label, count(*) AS n_days
FROM ({CURRENT_READINGS}) UNPIVOT INCLUDE NULLS (label FOR column_name IN (approval_status, qualifier)) GROUP BY ALL
"""

ESTIMATED_BY_MONTH = f"""
SELECT gauge_id, month(obs_date)::INT AS month_no, count(*) AS n_days,
    count(*) FILTER (regexp_matches(qualifier, 'ESTIMATED|ICE')) AS estimated_days,
    estimated_days / n_days AS estimated_share
FROM ({CURRENT_READINGS}) GROUP BY gauge_id, month_no
"""

MONTHLY_FLOW_PROFILE = f"""
WITH flows AS (
    SELECT gauge_id, month(obs_date)::INT AS month_no, flow_cfs FROM ({CURRENT_READINGS}) WHERE flow_cfs IS NOT NULL
), boxes AS (
    SELECT gauge_id, month_no, quantile_cont(flow_cfs, 0.25) AS q1, median(flow_cfs) AS median_flow,
        quantile_cont(flow_cfs, 0.75) AS q3, round(q1 - 1.5 * (q3 - q1), 9) AS low,
            round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM flows GROUP BY gauge_id, month_no
)
SELECT gauge_id, month_no, count(*) AS n_days, q1, median_flow, q3,
    least(min(flow_cfs) FILTER (flow_cfs >= low), q1) AS whisker_low,
    greatest(max(flow_cfs) FILTER (flow_cfs <= high), q3) AS whisker_high,
    count(*) FILTER (flow_cfs NOT BETWEEN low AND high) AS n_outliers
FROM flows JOIN boxes USING (gauge_id, month_no) GROUP BY gauge_id, month_no, q1, median_flow, q3
"""

FLOW_HISTOGRAM = f"""
WITH scaled AS (
    FROM (SELECT gauge_id, flow_cfs AS plain, {log_flow("flow_cfs")} AS log FROM ({CURRENT_READINGS}))
    UNPIVOT (x FOR flow_scale IN (plain, log))
)
SELECT gauge_id, flow_scale, bin_no, bin_no_lo + bin_no * (bin_no_hi - bin_no_lo) / 60 AS bin_low,
    bin_no_lo + (bin_no + 1) * (bin_no_hi - bin_no_lo) / 60 AS bin_high, count(*) AS n_days
FROM (SELECT *, {_bin_columns("bin_no", "x", 60)} FROM scaled WINDOW together AS (PARTITION BY gauge_id, flow_scale))
GROUP BY ALL
"""

CORRELATION_RANKING = f"""
SELECT *, row_number() OVER (PARTITION BY gauge_id ORDER BY round(abs_correlation, 9) DESC NULLS LAST, driver)::INT
    AS driver_rank
FROM (
    SELECT gauge_id, driver, count(*) AS n_rows,
        CASE WHEN count(DISTINCT round(x, 9)) > 1 AND count(DISTINCT round(target_log_flow_next_day, 9)) > 1
            THEN abs(corr(x, target_log_flow_next_day)) END AS abs_correlation
    FROM ({FEATURE_MATRIX})
    UNPIVOT (x FOR driver IN (log_flow_t, flow_t, precip_sum_7d, precip_sum_3d, precip_mm, tmax_c, tmin_c))
    GROUP BY ALL)
"""

PERSISTENCE_DENSITY = f"""
SELECT gauge_id, today_bin, tomorrow_bin, count(*) AS n_days
FROM (SELECT gauge_id, {_bin_columns("today_bin", "log_flow_t", 55)},
    {_bin_columns("tomorrow_bin", "target_log_flow_next_day", 55)}
    FROM ({FEATURE_MATRIX}) WINDOW together AS (PARTITION BY gauge_id))
GROUP BY ALL
"""

RAIN_RESPONSE = f"""
WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY gauge_id ORDER BY obs_date) - 1 AS i, count(*) OVER gauge AS n,
        round(quantile_cont(precip_mm, 0.99) OVER gauge, 9) AS heavy
    FROM ({CURRENT_READINGS}) WHERE flow_cfs IS NOT NULL AND precip_mm IS NOT NULL
        WINDOW gauge AS (PARTITION BY gauge_id)
), events AS (
    SELECT e.gauge_id, e.i, eve.flow_cfs AS base, unnest(range(-2, 8))::INT AS row_offset
    FROM kept e JOIN kept eve ON eve.gauge_id = e.gauge_id AND eve.i = e.i - 1
    WHERE e.precip_mm > e.heavy AND e.i > 2 AND e.i < e.n - 8 AND eve.flow_cfs > 0
)
SELECT e.gauge_id, row_offset, count(*) AS n_events, quantile_cont(flow_cfs / base, 0.25) AS ratio_q1,
    median(flow_cfs / base) AS ratio_median, quantile_cont(flow_cfs / base, 0.75) AS ratio_q3
FROM events e JOIN kept ON kept.gauge_id = e.gauge_id AND kept.i = e.i + row_offset GROUP BY ALL
"""

_HYDROGRAPH = f"""
SELECT gauge_id, obs_date, flow_cfs, precip_mm, median(flow_cfs) OVER (PARTITION BY gauge_id) AS record_median_cfs
FROM ({CURRENT_READINGS})
"""

RECENT_HYDROGRAPH = f"{_HYDROGRAPH} QUALIFY obs_date >= max(obs_date) OVER (PARTITION BY gauge_id) - 730"

FLOOD_HYDROGRAPH = (
    f"{_HYDROGRAPH} QUALIFY obs_date BETWEEN '2026-06-01' AND '2026-07-31'"
)
