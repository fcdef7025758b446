"""Data quality checks and the diagnostic reports that explain their results."""

from datetime import date

from pyspark.sql import DataFrame

from gaugecast.config import DEFAULTS, QualityLimits
from gaugecast.functions.dates import date_literal, utc_date
from gaugecast.functions.labels import (
    all_matching_labels,
    format_template,
    first_matching_label,
    explode_rows,
    text_literal,
)
from gaugecast.functions.numbers import double_literal, nan_to_null
from gaugecast.functions.windows import (
    OVER_GAUGE_BY_DATE,
    OVER_CUMULATIVE,
    OVER_FULL_HISTORY,
)
from gaugecast.operators.readings import (
    MEASURES,
    REQUIRED_COLUMNS,
    get_latest_deliveries,
)
from gaugecast.relational import (
    GAUGE_KEYS,
    GAUGE_DAY_KEYS,
    aggregate,
    derive_columns,
    missing_columns,
    project,
)

GAUGE_LOAD_KEY = ["gauge_id", "load_date"]
_BITMAP_KEY = [*GAUGE_LOAD_KEY, "word"]
_BITMAP_COLUMNS = ("readings", "late", "incomplete", "out_of_range")

# Per-gauge metrics used by the checks, excluding recent null counts and duplicates. Each entry is
# (SQL type, aggregate function, per-row expression).
_PROFILE_METRICS = {
    "n_rows": ("BIGINT", "sum", "1"),
    "first_date": ("DATE", "min", "obs_date"),
    "last_date": ("DATE", "max", "obs_date"),
    "first_missing": (
        "DATE",
        "min",
        "if(datediff(obs_date, previous_date) > 1, date_add(previous_date, 1), NULL)",
    ),
    "min_flow": ("DOUBLE", "min", "flow_cfs"),
    "max_flow": ("DOUBLE", "max", "flow_cfs"),
    "max_tmax": ("DOUBLE", "max", "tmax_c"),
    "min_tmin": ("DOUBLE", "min", "tmin_c"),
    **{
        f"null_{column}": ("BIGINT", "sum", f"int({column} IS NULL)")
        for column in MEASURES
    },
}
_RUNNING_METRICS = _PROFILE_METRICS | {"duplicates": ("BIGINT", "sum", "duplicates")}
TOTALS_SCHEMA = f"STRUCT<{', '.join(f'{name}: {sql_type}' for name, (sql_type, *_) in _RUNNING_METRICS.items())}>"
_PREVIOUS_DATE = f"lag(obs_date) {OVER_GAUGE_BY_DATE}"
_FOLLOWING_ROW_COUNT = (
    f"count(*) {OVER_FULL_HISTORY} - row_number() {OVER_GAUGE_BY_DATE}"
)
_CHECK_RESULT_METRICS = {
    "n_rows": "BIGINT",
    "duplicates": "BIGINT",
    "missing_days": "BIGINT",
    "first_missing": "DATE",
    "stale_days": "INT",
}


def find_duplicate_days(df: DataFrame, *load_keys: str) -> DataFrame:
    """Return the days that appear more than once per gauge and load, with their ``duplicates`` count.

    ``load_keys`` are the columns that identify a load. If omitted, all rows are treated as one load.
    """
    return aggregate(
        df, [*GAUGE_DAY_KEYS, *load_keys], duplicates="count(*) - 1"
    ).filter("duplicates > 0")


def count_duplicates_per_gauge(df: DataFrame, *load_keys: str) -> DataFrame:
    """Return per-gauge totals of ``find_duplicate_days``, using date bitmaps so 64 days share one shuffled row."""
    bit_mask = "shiftleft(1L, coalesce(pmod(unix_date(obs_date), 64), 0))"
    word_keys = ["gauge_id", *load_keys, "shiftright(unix_date(obs_date), 6) AS word"]
    duplicates_per_word = aggregate(
        df, word_keys, duplicates=f"count(*) - bit_count(bit_or({bit_mask}))"
    )
    return aggregate(
        duplicates_per_word.filter("duplicates > 0"),
        GAUGE_KEYS,
        duplicates="sum(duplicates)",
    )


def _with_duplicate_counts(
    df: DataFrame, duplicate_counts: DataFrame, keys: list[str]
) -> DataFrame:
    totals = aggregate(duplicate_counts, keys, duplicates="sum(duplicates)")
    return derive_columns(
        df.join(totals, keys, "left"), duplicates="coalesce(duplicates, 0)"
    )


def _compute_profile_metrics(readings: DataFrame, limits: QualityLimits) -> DataFrame:
    readings = derive_columns(
        readings,
        previous_date=_PREVIOUS_DATE,
        is_recent=f"{_FOLLOWING_ROW_COUNT} < {limits.recent_rows}",
    )
    return aggregate(
        readings,
        GAUGE_KEYS,
        **{
            name: f"{agg_func}({expr})"
            for name, (_, agg_func, expr) in _PROFILE_METRICS.items()
        },
        **{
            f"recent_null_{column}": f"count_if(is_recent AND {column} IS NULL)"
            for column in MEASURES
        },
    )


def profile_gauges(
    readings: DataFrame,
    duplicate_counts: DataFrame,
    limits: QualityLimits = DEFAULTS.quality,
) -> DataFrame:
    """Compute quality metrics over each gauge's full history. ``readings`` must retain any infinite values."""
    return _with_duplicate_counts(
        _compute_profile_metrics(readings, limits), duplicate_counts, GAUGE_KEYS
    )


def get_latest_with_duplicate_counts(loads: DataFrame) -> DataFrame:
    """Return the latest delivery per gauge and day, with that day's count of within-load duplicates."""
    return _with_duplicate_counts(
        get_latest_deliveries(loads),
        find_duplicate_days(loads, "loaded_at"),
        GAUGE_DAY_KEYS,
    )


def with_running_totals(readings: DataFrame) -> DataFrame:
    """Fill in cumulative ``totals`` and ``previous_date`` for rows from ``get_latest_with_duplicate_counts``.

    If a gauge's earliest rows already have totals, accumulation resumes from the last of them.
    """
    readings = derive_columns(
        readings,
        previous_date=_PREVIOUS_DATE,
        carried=f"if(lead(totals) {OVER_GAUGE_BY_DATE} IS NULL, totals, NULL)",
    )
    cumulative_exprs = (
        f"{agg_func}(if(totals IS NULL, {expr}, carried.{name})) {OVER_CUMULATIVE} AS {name}"
        for name, (_, agg_func, expr) in _RUNNING_METRICS.items()
    )
    return derive_columns(
        readings, totals=f"coalesce(totals, struct({', '.join(cumulative_exprs)}))"
    ).drop("carried")


def profile_from_totals(
    readings: DataFrame, history: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Compute quality metrics as of each day. ``history`` holds the totals from ``limits.recent_rows`` days earlier.

    Assumes one row per day in the recent window. Otherwise the gauge has date gaps and fails an earlier check.
    """
    lagged_totals = project(
        history,
        "gauge_id",
        obs_date=f"date_add(obs_date, {limits.recent_rows})",
        earlier="totals",
    )
    recent_nulls = {
        f"recent_null_{name}": f"totals.null_{name} - coalesce(earlier.null_{name}, 0)"
        for name in MEASURES
    }
    return project(
        readings.join(lagged_totals, GAUGE_DAY_KEYS, "left"),
        *GAUGE_DAY_KEYS,
        "previous_date",
        "totals.*",
        **recent_nulls,
    )


def _build_checks(limits: QualityLimits) -> dict[str, tuple[str, str]]:
    """Map each check to its failure condition and message template, in evaluation order."""
    null_checks = {
        f"null_{column}": (
            f"recent_null_{column} / recent_rows > {double_literal(limits.max_null_share)}",
            f"{column} is missing in {{recent_null_{column}}} of the newest {{recent_rows}} rows",
        )
        for column in MEASURES
    }
    return {
        "row_count": (
            "n_rows < min_rows",
            "the record has {n_rows} rows and should have {min_rows} or more",
        ),
        "duplicate_dates": (
            "duplicates > 0",
            "{duplicates} rows repeat a date within one load",
        ),
        "missing_days": (
            "missing_days > 0",
            "{missing_days} days are missing, the first on {first_missing}",
        ),
        **null_checks,
        "stale": (
            f"stale_days > {limits.max_stale_days}",
            "the newest reading is {stale_days} days old",
        ),
        "negative_flow": ("min_flow < 0", "negative flow of {min_flow} cfs"),
        "flow_too_high": (
            f"max_flow > {limits.max_flow_cfs}",
            "impossible flow of {max_flow} cfs",
        ),
        "temperature": (
            f"max_tmax > {limits.max_temp_c} OR min_tmin < {limits.min_temp_c}",
            f"temperature outside {limits.min_temp_c:g}..{limits.max_temp_c:g} C",
        ),
    }


def apply_checks(
    profile: DataFrame,
    gauges: DataFrame,
    check_date: str,
    limits: QualityLimits = DEFAULTS.quality,
) -> DataFrame:
    """Add ``passed``, the first ``failed_check`` and its ``reason`` to a profile. ``check_date`` is a SQL expression."""
    metrics = derive_columns(
        profile.join(gauges.select("gauge_id", "min_rows"), GAUGE_KEYS, "left"),
        min_rows=f"coalesce(min_rows, {limits.default_min_rows})",
        missing_days="datediff(last_date, first_date) + 1 - n_rows",
        recent_rows=f"least(n_rows, {limits.recent_rows})",
        stale_days=f"datediff({check_date}, last_date)",
    )
    checks = _build_checks(limits)
    results = derive_columns(
        metrics,
        failed_check=first_matching_label(
            {name: condition for name, (condition, _) in checks.items()}
        ),
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {format_template(message)}"
        for name, (_, message) in checks.items()
    )
    return derive_columns(
        results,
        passed="failed_check IS NULL",
        reason=f"CASE failed_check {when_clauses} END",
    )


def run_quality_checks(
    loads: DataFrame,
    gauges: DataFrame,
    check_date: date,
    limits: QualityLimits = DEFAULTS.quality,
    duplicate_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one check result per gauge. If a required column is missing, every gauge fails with ``missing_columns``.

    For loads that are already merged, ``duplicate_counts`` supplies the pre-merge ``duplicates``.
    """
    if missing := missing_columns(loads, [*REQUIRED_COLUMNS, "loaded_at"]):
        return project(
            project(
                loads, gauge_id="bigint(NULL)" if "gauge_id" in missing else "gauge_id"
            ).distinct(),
            "gauge_id",
            passed="false",
            failed_check="'missing_columns'",
            **{
                name: f"CAST(NULL AS {sql_type})"
                for name, sql_type in _CHECK_RESULT_METRICS.items()
            },
            reason=text_literal(f"missing required columns: {', '.join(missing)}"),
        )
    duplicate_counts = (
        find_duplicate_days(loads, "loaded_at")
        if duplicate_counts is None
        else duplicate_counts
    )
    profile = profile_gauges(get_latest_deliveries(loads), duplicate_counts, limits)
    results = apply_checks(profile, gauges, date_literal(check_date), limits)
    return results.selectExpr(
        "gauge_id", "passed", "failed_check", *_CHECK_RESULT_METRICS, "reason"
    )


def find_date_gaps(loads: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each gauge's first and last reading."""
    days = derive_columns(
        loads.select(*GAUGE_DAY_KEYS).distinct(), previous_date=_PREVIOUS_DATE
    )
    gaps = project(
        days,
        "gauge_id",
        gap_start="date_add(previous_date, 1)",
        gap_end="date_sub(obs_date, 1)",
        missing_days="datediff(obs_date, previous_date) - 1",
    )
    return gaps.filter("missing_days > 0")


def compute_null_rates(
    loads: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Compute null rates per gauge and measure, over both the most recent rows and the full history."""
    unpivot_expr = explode_rows(
        *(
            {
                "column_name": f"'{column}'",
                "recent_missing": f"recent_null_{column}",
                "missing": f"null_{column}",
            }
            for column in MEASURES
        )
    )
    profile = _compute_profile_metrics(get_latest_deliveries(loads), limits)
    counts = project(
        profile,
        "gauge_id",
        "n_rows",
        unpivot_expr,
        recent_rows=f"least(n_rows, {limits.recent_rows})",
    )
    return project(
        counts,
        "gauge_id",
        "column_name",
        "recent_rows",
        "recent_missing",
        recent_share="recent_missing / recent_rows",
        record_share="missing / n_rows",
        failed=f"recent_missing / recent_rows > {double_literal(limits.max_null_share)}",
    )


def _build_range_rules(limits: QualityLimits) -> dict[str, tuple[str, str]]:
    """Map each range rule to its column and the comparison that indicates a violation."""
    return {
        "negative_flow": ("flow_cfs", "< 0"),
        "flow_too_high": ("flow_cfs", f"> {limits.max_flow_cfs}"),
        "tmax_too_high": ("tmax_c", f"> {limits.max_temp_c}"),
        "tmin_too_low": ("tmin_c", f"< {limits.min_temp_c}"),
    }


def _range_violation_conditions(limits: QualityLimits) -> dict[str, str]:
    return {
        rule: f"{nan_to_null(column)} {comparison}"
        for rule, (column, comparison) in _build_range_rules(limits).items()
    }


def with_violated_rules(
    readings: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Add a ``rules`` column listing the range rules that each reading violates."""
    return derive_columns(
        readings, rules=all_matching_labels(_range_violation_conditions(limits))
    )


def range_violations(
    invalid_readings: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Return one row per reading and violated rule, with the out-of-range value."""
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN {column}"
        for rule, (column, _) in _build_range_rules(limits).items()
    )
    violations = derive_columns(invalid_readings, rule="explode(rules)")
    return project(
        violations,
        *GAUGE_DAY_KEYS,
        "rule",
        "reading_id",
        bad_value=f"CASE rule {when_clauses} END",
    )


def delivery_bitmaps(
    loads: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Build bitmaps of seen, late, incomplete and out-of-range deliveries, with one bit per reading id in 64-bit words.

    Setting a bit is idempotent, so each delivery is counted once regardless of how often or how much later it is
    redelivered, without keeping a state row per delivery.
    """
    flags = {
        "readings": "true",
        "late": f"datediff(load_date, obs_date) > {limits.max_stale_days}",
        "incomplete": " OR ".join(
            f"{nan_to_null(column)} IS NULL" for column in MEASURES
        ),
        "out_of_range": " OR ".join(_range_violation_conditions(limits).values()),
    }
    bit_masks = project(
        derive_columns(
            loads, load_date=utc_date("loaded_at"), word="shiftright(reading_id, 6)"
        ),
        *_BITMAP_KEY,
        newest_date="obs_date",
        **{
            name: f"if({flags[name]}, shiftleft(1L, int(reading_id & 63)), 0L)"
            for name in _BITMAP_COLUMNS
        },
    )
    return merge_bitmaps(bit_masks)


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps with bitwise OR into one row per gauge, load date and word."""
    merge_exprs = {name: f"bit_or({name})" for name in _BITMAP_COLUMNS}
    return aggregate(
        bitmaps, _BITMAP_KEY, newest_date="max(newest_date)", **merge_exprs
    )


def load_counts(bitmaps: DataFrame) -> DataFrame:
    """Count total, late, incomplete and out-of-range deliveries per gauge and load date."""
    count_exprs = {f"n_{name}": f"sum(bit_count({name}))" for name in _BITMAP_COLUMNS}
    return aggregate(
        bitmaps, GAUGE_LOAD_KEY, newest_date="max(newest_date)", **count_exprs
    )
