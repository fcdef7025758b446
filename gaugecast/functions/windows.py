"""Window specifications partitioned by gauge and ordered by date.

These windows are only applied to rows already deduplicated by gauge and date. This limits each partition to 366 rows
per year of history, however often a gauge is reloaded or rescored.
"""

GAUGE_WINDOW_SPEC = "PARTITION BY gauge_id ORDER BY obs_date"
OVER_GAUGE_BY_DATE = f"OVER ({GAUGE_WINDOW_SPEC})"
OVER_CUMULATIVE = f"OVER ({GAUGE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
# Use the same ordering as the other windows, so Spark evaluates them all in one pass with a single sort.
OVER_FULL_HISTORY = f"OVER ({GAUGE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def rolling_count_if(
    condition: str, preceding: int, following: int = 0, series: str = GAUGE_WINDOW_SPEC
) -> str:
    """Count the rows that match a condition in a frame around the current row.

    Spark re-aggregates a sliding frame for every row but updates a cumulative frame incrementally. Subtracting two
    cumulative counts therefore makes the cost independent of the frame width.
    """
    frame_end = f"{following} FOLLOWING" if following else "CURRENT ROW"
    before_start = f"{preceding + 1} PRECEDING"
    count_prefix = (
        f"count_if({condition}) OVER ({series} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return f"({count_prefix} {frame_end}) - {count_prefix} {before_start}))"
