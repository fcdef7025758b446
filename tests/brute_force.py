"""Brute-force reference implementations in pure Python."""

import math
from bisect import bisect_right
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction


def quantile(values: list[float], probability: Fraction) -> float:
    """Compute a quantile using linear interpolation."""
    sorted_values = sorted(values)
    position = probability * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * float(position % 1)


def compute_psi(
    edges: list[float], reference: list[float], current: list[float]
) -> float:
    """Compute the PSI for the given bin edges. A value equal to an edge falls in the upper bin."""
    expected, actual = (
        Counter(bisect_right(edges, value) for value in sample)
        for sample in (reference, current)
    )
    proportions = [
        (max(actual[i] / len(current), 1e-6), max(expected[i] / len(reference), 1e-6))
        for i in expected | actual
    ]
    return sum(
        (p_actual - p_expected) * math.log(p_actual / p_expected)
        for p_actual, p_expected in proportions
    )


def psi(reference: list[float], current: list[float]) -> float:
    """Compute the PSI using the reference sample's distinct interior deciles as bin edges."""
    edges = sorted({round(quantile(reference, Fraction(k, 10)), 9) for k in range(11)})
    return compute_psi(
        edges[1:-1],
        *([round(value, 9) for value in sample] for sample in (reference, current)),
    )


def seasonal_reference(
    dates: list[date], start: date, end: date, pad_days: int = 7, years: int = 10
) -> list[date]:
    """Return the dates up to ``years`` years before a window that fall in its padded day-of-year range."""
    window = [
        (start + timedelta(offset)).timetuple().tm_yday
        for offset in range((end - start).days + 1)
    ]
    season = {
        (day - 1 + shift) % 365 + 1
        for day in window
        for shift in range(-pad_days, pad_days + 1)
    }
    try:
        earliest = start.replace(year=start.year - years) if years else date.min
    except ValueError:
        earliest = start.replace(year=start.year - years, day=28)
    return [
        day
        for day in dates
        if earliest <= day < start and day.timetuple().tm_yday in season
    ]


def predict_row(model: dict, row: dict) -> float:
    """Score a row with the tree ensemble, returning NaN if any value on a decision path is missing."""
    try:
        prediction = model["base_score"]
        for tree in model["trees"]:
            node, num_splits = 0, len(tree["predictors"])
            while node < num_splits:
                if math.isnan(value := row[tree["predictors"][node]]):
                    return math.nan
                node = 2 * node + (1 if value < tree["thresholds"][node] else 2)
            prediction += tree["leaves"][node - num_splits]
    except (TypeError, LookupError):
        return math.nan
    return prediction
