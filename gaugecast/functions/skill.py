"""Forecast error metrics over the columns ``prediction``, ``actual`` and ``persistence``, all in log flow.

The Nash-Sutcliffe efficiency (NSE) uses the mean of the actuals as its baseline, which overstates the skill of river
flow models. The persistence index (PI) uses the persistence baseline (tomorrow equals today): a negative PI means
the model is worse than that naive forecast.
"""

ERROR = "(prediction - actual)"
SE_MODEL = f"({ERROR} * {ERROR})"
SE_PERSISTENCE = "((actual - persistence) * (actual - persistence))"
IS_SCORABLE = (
    "(prediction IS NOT NULL AND actual IS NOT NULL AND persistence IS NOT NULL)"
)

METRICS = {
    "rmse": f"sqrt(avg({SE_MODEL}))",
    "mae": f"avg(abs({ERROR}))",
    "nse": f"if(min(actual) < max(actual), 1 - try_divide(avg({SE_MODEL}), var_pop(actual)), NULL)",
    "pi": f"1 - try_divide(sum({SE_MODEL}), sum({SE_PERSISTENCE}))",
}
LOWER_IS_BETTER = ("rmse", "mae")

# Any missing prediction makes every metric null, so a model is never evaluated on only the days it could predict.
STRICT_METRICS = {
    name: f"if(count(prediction) = count(*), {metric}, NULL)"
    for name, metric in METRICS.items()
}
