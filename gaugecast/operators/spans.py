"""Prune a long history to the rows needed to process a date range.

Lags are row-based and a gauge's history may have gaps, so no fixed padding in days is safe. Each gauge's required
range is computed from the two key columns alone, using 64-day bitmaps. Dates that many gauges need are pushed down
to the scan as literal predicates, and the few gauges that need a wider range get the remaining rows via a semi join.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from gaugecast.functions.dates import in_date_range
from gaugecast.relational import aggregate, derive_columns
from gaugecast.sources.scratch import materialize

_BLOCK_DAYS = 64
_BLOCK = f"floor(unix_date(obs_date) / {_BLOCK_DAYS})"


def prune_to_padded_span(
    df: DataFrame, start: date | None, end: date | None, before: int, after: int = 0
) -> DataFrame:
    """Keep at least the rows in an inclusive date range, padded by ``before`` and ``after`` observed days per gauge."""
    if not (start or end):
        return df
    blocks = _day_counts(
        df,
        earlier=f"NOT {in_date_range('obs_date', start, None)}",
        later=f"NOT {in_date_range('obs_date', None, end)}",
        inside=in_date_range("obs_date", start, end),
    )
    in_padded_span = f"inside > 0 OR {_in_first_days_condition('earlier', before, 'DESC')} OR {_in_first_days_condition('later', after, 'ASC')}"
    return _filter_to_blocks(
        df,
        derive_columns(
            blocks,
            needed=f"({in_padded_span}) AND max(inside) OVER (PARTITION BY gauge_id) > 0",
        ),
    )


def prune_to_latest_days(df: DataFrame, n_days: int) -> DataFrame:
    """Keep at least the rows for each gauge's latest ``n_days`` observed days."""
    return _filter_to_blocks(
        df,
        derive_columns(
            _day_counts(df, days="true"),
            needed=_in_first_days_condition("days", n_days, "DESC"),
        ),
    )


def find_lookback_start(
    df: DataFrame, n_days: int, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Return a start date ``since`` covering at least ``n_days`` observed days, for each gauge that has that many.

    ``cutoffs`` optionally gives each gauge an ``as_of`` date after which days are ignored. Only blocks that end by
    that date count, so days in the weeks just before it may be ignored too.
    """
    blocks = _day_counts(df, days="true")
    if cutoffs is not None:
        blocks = blocks.join(cutoffs, "gauge_id").filter(
            f"(block + 1) * {_BLOCK_DAYS} - 1 <= unix_date(as_of)"
        )
    blocks = derive_columns(
        blocks, needed=_in_first_days_condition("days", n_days, "DESC")
    ).filter("needed")
    start_date_expr = f"date_from_unix_date(int(min(block) * {_BLOCK_DAYS}))"
    return (
        aggregate(blocks, ["gauge_id"], since=start_date_expr, days="sum(days)")
        .filter(f"days >= {n_days}")
        .drop("days")
    )


def _day_counts(df: DataFrame, **conditions: str) -> DataFrame:
    day_bit = f"shiftleft(1L, pmod(unix_date(obs_date), {_BLOCK_DAYS}))"
    counts = {
        name: f"bit_count(bit_or(if({condition}, {day_bit}, 0L)))"
        for name, condition in conditions.items()
    }
    return aggregate(df, ["gauge_id", f"{_BLOCK} AS block"], **counts)


def _in_first_days_condition(count_column: str, n_days: int, direction: str) -> str:
    return f"({count_column} > 0 AND sum({count_column}) OVER (PARTITION BY gauge_id ORDER BY block {direction}) - {count_column} < {n_days})"


def _filter_to_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    required_blocks = materialize(blocks.filter("needed").select("gauge_id", "block"))
    # Safe to collect: only about six blocks per calendar year.
    gauge_counts = dict(required_blocks.groupBy("block").count().collect())
    if not gauge_counts:
        return df.limit(0)
    in_common_range = _block_range_condition(
        [
            block
            for block, n_gauges in gauge_counts.items()
            if 4 * n_gauges >= max(gauge_counts.values())
        ]
    )
    remaining_df = derive_columns(
        df.filter(
            f"{_block_range_condition(list(gauge_counts))} AND NOT {in_common_range}"
        ),
        block=_BLOCK,
    )
    return df.filter(in_common_range).unionByName(
        remaining_df.join(required_blocks, ["gauge_id", "block"], "left_semi").drop(
            "block"
        )
    )


def _block_range_condition(blocks: list[int]) -> str:
    def epoch_day_to_date(epoch_day: int) -> date | None:
        try:
            return date(1970, 1, 1) + timedelta(epoch_day)
        except OverflowError:
            return None

    return in_date_range(
        "obs_date",
        epoch_day_to_date(min(blocks) * _BLOCK_DAYS),
        epoch_day_to_date((max(blocks) + 1) * _BLOCK_DAYS - 1),
    )
