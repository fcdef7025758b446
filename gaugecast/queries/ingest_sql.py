"""DuckDB statements for queries on raw source documents and the stored reading history."""

from gaugecast.queries.inputs_sql import LATEST_DELIVERIES, finite, utc_date

_WEATHER_ARRAYS = (
    "precipitation_sum",
    "temperature_2m_max",
    "temperature_2m_min",
    "time",
)
_VALUES = (
    "flow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c"
)


def parse_strict_date(expr: str) -> str:
    """Build an expression that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    well_formed = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} > '0001'"
    return f"CASE WHEN {well_formed} THEN try_cast({expr} AS DATE) END"


def _parse_documents(table: str) -> str:
    return f"SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS document FROM {table}"


def _parse_weather_number(column: str) -> str:
    return f"CASE WHEN json_type({column}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {column}::DOUBLE END"


FLOW_RECORDS = rf"""
WITH pages AS (
    SELECT page_id, gauge_id, fetch_id, json_extract(document, '$.features[*]') AS features
    FROM ({_parse_documents("flow_pages")})
), records AS (
    SELECT page_id, gauge_id, fetch_id, generate_subscripts(features, 1) - 1 AS record_no, unnest(features) AS record
    FROM pages
), fields AS (
    SELECT *, record ->> '$.properties.time' AS day, record ->> '$.properties.value' AS flow,
        record -> '$.properties.qualifier' AS marks, record ->> '$.properties.last_modified' AS edited
    FROM records
)
SELECT page_id, record_no::INT AS record_no, gauge_id, fetch_id, {parse_strict_date("day")} AS obs_date,
    CASE WHEN regexp_full_match(flow, '[ 0-9.eE+-]+') THEN {finite("try_cast(flow AS DOUBLE)")} END AS flow_cfs,
    record ->> '$.properties.approval_status' AS approval_status,
    CASE WHEN json_type(marks) = 'ARRAY' THEN coalesce(array_to_string(marks ->> '$[*]', ','), '')
        ELSE marks ->> '$' END AS qualifier,
    CASE WHEN regexp_matches(edited, 'T.*[Z+-]') THEN try_cast(edited AS TIMESTAMPTZ)
        WHEN contains(edited, 'T') THEN try_cast(edited || 'Z' AS TIMESTAMPTZ) END AS last_modified
FROM fields
"""

WEATHER_DAYS = f"""
WITH arrays AS (
    SELECT response_id, gauge_id,
        {", ".join(f"json_extract(document, '$.daily.{name}[*]') AS {name}" for name in _WEATHER_ARRAYS)}
    FROM ({_parse_documents("weather_responses")})
), entries AS (
    SELECT response_id, gauge_id, generate_subscripts(time, 1) - 1 AS day_no,
        {", ".join(f"unnest({name}) AS {name}" for name in _WEATHER_ARRAYS)}
    FROM arrays
    WHERE {" AND ".join(f"len(arrays.{name}) = len(arrays.time)" for name in _WEATHER_ARRAYS)}
)
SELECT response_id, day_no::INT AS day_no, gauge_id, {parse_strict_date("(time ->> '$')")} AS obs_date,
    {_parse_weather_number("precipitation_sum")} AS precip_mm, {_parse_weather_number("temperature_2m_max")} AS tmax_c,
    {_parse_weather_number("temperature_2m_min")} AS tmin_c
FROM entries
"""

PAGE_CHAINS = f"""
WITH RECURSIVE pages AS (
    SELECT page_id, gauge_id, fetch_id, followed_href, json_type(document, '$.features') = 'ARRAY' AS readable,
        json_array_length(document, '$.features') AS records,
        list_filter(json_extract(document, '$.links[*]'), lambda link: (link ->> 'rel') = 'next')[1] ->> 'href' AS next,
        count(*) OVER (PARTITION BY gauge_id, fetch_id) AS landed
    FROM ({_parse_documents("flow_pages")})
), walk AS (
    SELECT page_id, gauge_id, fetch_id, next, 1 AS depth FROM pages WHERE readable AND followed_href IS NULL
    UNION
    SELECT p.page_id, p.gauge_id, p.fetch_id, p.next, depth + 1
    FROM walk w JOIN pages p USING (gauge_id, fetch_id)
    WHERE p.readable AND p.followed_href = w.next AND depth < p.landed
)
SELECT gauge_id, fetch_id, count(*) AS pages_landed, count(depth) AS pages_reached,
    coalesce(sum(records) FILTER (depth > 0), 0)::BIGINT AS records_reached, coalesce(max(depth), 0) AS max_depth,
    bool_or(depth IS NOT NULL AND next IS NULL) AS complete
FROM pages LEFT JOIN (SELECT page_id, min(depth) AS depth FROM walk GROUP BY ALL) USING (page_id)
GROUP BY ALL
"""

MISSING_SOURCE_FIELDS = f"""
WITH checked AS (
    SELECT 'flow' AS feed, page_id AS document_id, gauge_id, json_type(document) = 'OBJECT' AS readable,
        CASE WHEN json_type(document, '$.features') = 'ARRAY'
            THEN list_filter(['time', 'value'], lambda name: list_contains(list_transform(
                json_extract(document, '$.features[*]'), lambda record: json_exists(record, '$.properties.' || name)),
                    false))
            ELSE ['features'] END AS missing
    FROM ({_parse_documents("flow_pages")})
    UNION ALL
    SELECT 'weather', response_id, gauge_id, json_type(document) = 'OBJECT',
        list_filter({list(_WEATHER_ARRAYS)}, lambda name: json_type(document,
            '$.daily.' || name) IS DISTINCT FROM 'ARRAY')
    FROM ({_parse_documents("weather_responses")})
)
SELECT feed, document_id, gauge_id,
    CASE WHEN readable IS NOT TRUE THEN 'unreadable' WHEN len(missing) > 0 THEN 'missing_fields'
        ELSE 'ok' END AS verdict,
    CASE WHEN readable THEN missing ELSE [] END AS missing_fields
FROM checked
"""

IN_SCOPE_RECORDS = f"""
SELECT r.* FROM ({FLOW_RECORDS}) r LEFT JOIN gauges USING (gauge_id)
WHERE obs_date >= coalesce(start_date, DATE '1944-01-01')
"""

RAW_DAILY_TABLE = f"""
SELECT page_id, record_no, gauge_id, obs_date, {_VALUES}
FROM ({IN_SCOPE_RECORDS})
JOIN (SELECT gauge_id, max(fetch_id) AS fetch_id FROM flow_pages GROUP BY ALL) USING (gauge_id, fetch_id)
LEFT JOIN (
    SELECT * FROM ({WEATHER_DAYS})
    QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY response_id DESC, day_no DESC) = 1
) USING (gauge_id, obs_date)
"""

RAW_TABLE_SUMMARY = f"""
SELECT gauge_id, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(*) FILTER (approval_status = 'Provisional') AS provisional_rows,
    count(*) FILTER (precip_mm IS NULL AND tmax_c IS NULL AND tmin_c IS NULL) AS rows_without_weather
FROM ({RAW_DAILY_TABLE}) GROUP BY ALL
"""

MERGED_READINGS = f"""
WITH stored AS ({LATEST_DELIVERIES}), fetched AS (
    SELECT *, precip_mm IS NULL AND tmax_c IS NULL AND tmin_c IS NULL AS no_weather FROM ({RAW_DAILY_TABLE})
    QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY page_id DESC, record_no DESC) = 1
), merged AS (
    SELECT gauge_id, obs_date, f.flow_cfs, f.approval_status, f.qualifier, f.last_modified,
        if(no_weather, s.precip_mm, f.precip_mm) AS precip_mm, if(no_weather, s.tmax_c, f.tmax_c) AS tmax_c,
        if(no_weather, s.tmin_c, f.tmin_c) AS tmin_c, s.reading_id, s.before
    FROM fetched f LEFT JOIN (SELECT *, struct_pack({_VALUES}) AS before FROM stored) s USING (gauge_id, obs_date)
)
SELECT gauge_id, obs_date, {_VALUES},
    CASE WHEN reading_id IS NULL THEN 'inserted' WHEN struct_pack({_VALUES}) IS DISTINCT FROM before THEN 'updated'
        ELSE 'unchanged' END AS change
FROM merged
UNION ALL
SELECT gauge_id, obs_date, {_VALUES}, 'kept' FROM stored ANTI JOIN fetched USING (gauge_id, obs_date)
"""

COMPACTED_READINGS = f"""
SELECT gauge_id, obs_date, reading_id, {_VALUES}, deliveries
FROM ({LATEST_DELIVERIES})
JOIN (SELECT gauge_id, obs_date, count(DISTINCT reading_id) AS deliveries FROM daily_readings GROUP BY ALL)
    USING (gauge_id, obs_date)
"""

WATER_YEAR_READINGS = f"SELECT * FROM ({COMPACTED_READINGS}) WHERE obs_date BETWEEN '2024-10-01' AND '2025-09-30'"

REVISED_FLOWS = f"""
WITH first AS (
    SELECT * FROM daily_readings QUALIFY row_number() OVER (PARTITION BY gauge_id, obs_date ORDER BY reading_id) = 1
)
SELECT gauge_id, obs_date, {finite("f.flow_cfs")} AS first_flow_cfs, {finite("c.flow_cfs")} AS current_flow_cfs,
    current_flow_cfs - first_flow_cfs AS change_cfs, f.approval_status AS first_status,
    c.approval_status AS current_status, coalesce(c.qualifier LIKE '%REVISED%', false) AS marked_revised,
    ({utc_date("c.loaded_at")} - {utc_date("f.loaded_at")})::INT AS days_later
FROM first f JOIN ({LATEST_DELIVERIES}) c USING (gauge_id, obs_date)
WHERE first_flow_cfs IS DISTINCT FROM current_flow_cfs
"""
