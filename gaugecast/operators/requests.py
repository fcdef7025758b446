"""Validate and score forecast requests containing caller-supplied observation windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.config import DEFAULTS, QualityLimits
from gaugecast.functions.dates import parse_strict_date, utc_hour
from gaugecast.functions.labels import first_matching_label, explode_rows
from gaugecast.functions.numbers import nan_to_null
from gaugecast.operators.features import HISTORY_ROWS, with_predictors
from gaugecast.operators.readings import MEASURES
from gaugecast.operators.scoring import FORECAST_CFS, apply_models
from gaugecast.relational import GAUGE_KEYS, aggregate, derive_columns, project

REQUEST_COLUMNS = ("request_id", "gauge_id", "received_at")
OUTCOMES = ("ok", "too_short", "invalid", "no_model", "nonfinite")
REQUESTS_PER_GROUP = 20_000
MAX_HOT_GAUGES = 50_000

_TOO_SHORT = f"coalesce(array_size(observations), 0) < {HISTORY_ROWS}"


def _field_violation_exprs(limits: QualityLimits) -> dict[str, str]:
    """Map each ``observation`` field to a SQL expression that yields its violation label, or null if it is valid."""
    temp_range = (limits.min_temp_c, limits.max_temp_c)
    valid_ranges = {
        "flow_cfs": (0, limits.max_flow_cfs),
        "precip_mm": (0, limits.max_precip_mm),
        "tmax_c": temp_range,
        "tmin_c": temp_range,
    }
    date_field = "observation.obs_date"
    violation_exprs = {
        "obs_date": first_matching_label(
            {
                "missing": f"{date_field} IS NULL",
                "bad_date": f"{parse_strict_date(date_field)} IS NULL",
            }
        )
    }
    for field, (low, high) in valid_ranges.items():
        value = f"observation.{field}"
        violation_exprs[field] = first_matching_label(
            {
                "missing": f"{nan_to_null(value)} IS NULL",
                "out_of_range": f"{value} < {low} OR {value} > {high}",
            }
        )
    return violation_exprs


def find_request_violations(
    requests: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Return all validation failures for each request. Only the violations are shuffled, not the requests."""
    length_violations = project(
        requests.filter(_TOO_SHORT),
        "request_id",
        observation_no="-1",
        field="'observations'",
        problem="'too_short'",
    )
    unpivot_expr = explode_rows(
        *(
            {"field": f"'{field}'", "problem": sql}
            for field, sql in _field_violation_exprs(limits).items()
        )
    )
    observations = requests.selectExpr(
        "request_id", "posexplode(observations) AS (observation_no, observation)"
    )
    field_violations = observations.selectExpr(
        "request_id", "observation_no", unpivot_expr
    ).filter("problem IS NOT NULL")
    return length_violations.unionByName(field_violations).distinct()


def _prepare_request_features(requests: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return one row per distinct request with its rejection reason or the predictors of its latest observation."""
    has_violation = f"exists(observations, observation -> coalesce({', '.join(_field_violation_exprs(limits).values())}) IS NOT NULL)"
    # Valid dates sort correctly as strings. The array index breaks ties between duplicate dates.
    observation_struct = f"struct(observation.obs_date, place, {', '.join(f'observation.{column}' for column in MEASURES)})"
    sorted_observations = f"sort_array(transform(observations, (observation, place) -> {observation_struct}))"
    validated = project(
        derive_columns(
            requests,
            refusal=first_matching_label(
                {"too_short": _TOO_SHORT, "invalid": has_violation}
            ),
        ),
        *REQUEST_COLUMNS,
        "refusal",
        history=f"if(refusal IS NULL, slice({sorted_observations}, -{HISTORY_ROWS}, {HISTORY_ROWS}), NULL)",
    )
    observations = validated.dropDuplicates(["request_id"]).selectExpr(
        *REQUEST_COLUMNS,
        "refusal",
        f"inline_outer(history) AS (obs_date, place, {', '.join(MEASURES)})",
    )
    window_spec = "PARTITION BY request_id ORDER BY obs_date, place"
    observations = derive_columns(
        derive_columns(observations, obs_date="date(obs_date)"),
        is_last=f"lead(place) OVER ({window_spec}) IS NULL",
    )
    return with_predictors(observations, series=window_spec).filter("is_last")


def _find_hot_gauges(requests: DataFrame, requests_per_group: int) -> DataFrame:
    """Return the gauges that need multiple salt groups, broadcast because a shuffle join on them would be skewed.

    The result is capped at ``MAX_HOT_GAUGES`` rows. A gauge beyond the cap stays in a single group and accounts for
    less than ``1 / MAX_HOT_GAUGES`` of all requests.
    """
    group_counts = aggregate(
        requests, GAUGE_KEYS, n_groups=f"ceil(count(*) / {requests_per_group})"
    ).filter("n_groups > 1")
    return F.broadcast(
        group_counts.orderBy(F.desc("n_groups"), "gauge_id").limit(MAX_HOT_GAUGES)
    )


def score_requests(
    requests: DataFrame,
    champions: DataFrame,
    limits: QualityLimits = DEFAULTS.quality,
    requests_per_group: int = REQUESTS_PER_GROUP,
) -> DataFrame:
    """Return the outcome of each distinct request and, if it is 'ok', the forecast from its gauge's champion.

    The number of requests per gauge is unbounded, so a hot gauge's requests are salted into as many groups as needed
    and its champion is replicated to each group.
    """
    hot_gauges = _find_hot_gauges(requests, requests_per_group)
    n_groups = "coalesce(n_groups, 1)"
    features = _prepare_request_features(requests, limits).join(
        hot_gauges, GAUGE_KEYS, "left"
    )
    features = derive_columns(features, salt=f"pmod(xxhash64(request_id), {n_groups})")
    models = derive_columns(
        champions.join(hot_gauges, GAUGE_KEYS, "left"),
        salt=f"explode(sequence(0L, {n_groups} - 1))",
    )
    scored = apply_models(
        features,
        models,
        [*REQUEST_COLUMNS, "refusal", "obs_date"],
        by=["gauge_id", "salt"],
    )
    failure_conditions = {
        "no_model": "run_id IS NULL",
        "nonfinite": f"{FORECAST_CFS} IS NULL",
    }
    response_exprs = {
        "as_of_date": "obs_date",
        "predicted_flow_cfs": f"bround({FORECAST_CFS}, 1)",
        "run_id": "run_id",
    }
    return project(
        derive_columns(
            scored,
            outcome=f"coalesce(refusal, {first_matching_label(failure_conditions, 'ok')})",
        ),
        *REQUEST_COLUMNS,
        "outcome",
        **{
            name: f"if(outcome = 'ok', {sql}, NULL)"
            for name, sql in response_exprs.items()
        },
    )


def hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests per UTC hour, in total and by outcome."""
    counts = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES
    }
    return aggregate(
        responses,
        [f"{utc_hour('received_at')} AS hour_start"],
        n_requests="count(*)",
        **counts,
    )
