"""Numeric expressions that behave the same with ANSI mode on or off."""


def double_literal(value: float) -> str:
    """Return a DOUBLE literal. Spark would parse a bare ``0.5`` as a DECIMAL."""
    return f"{float(value)!r}D"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, keeping infinities. Use before comparisons, as Spark orders NaN above every number."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def round9(value: str) -> str:
    """Round to nine decimals, so that floating-point noise cannot break a tie.

    Plain arithmetic is much faster than ``round``, which converts to decimal. Magnitudes of nine million or more
    are unchanged, as a double lacks nine-decimal precision there. Adding zero normalizes -0.0 to 0.0.
    """
    return f"if(abs({value}) < 9e6, rint(({value}) * 1e9) / 1e9 + 0D, {value})"


def clip(value: str, low: float, high: float) -> str:
    """Clip a non-null value to the range ``[low, high]``."""
    return f"least(greatest({value}, {double_literal(low)}), {double_literal(high)})"


def sorted_quantile(values: str, numerator: str, denominator: int) -> str:
    """Return the linearly interpolated ``numerator / denominator`` quantile of a sorted array.

    The position uses integer arithmetic, so a quantile that falls on an element returns that element exactly.
    """
    scaled_index = f"({numerator} * (size({values}) - 1))"
    lower = f"get({values}, int({scaled_index} div {denominator}))"
    upper = (
        f"get({values}, int(({scaled_index} + {denominator - 1}) div {denominator}))"
    )
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % {denominator} / {denominator}))"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based bin index of a value between ``low`` and ``high``. The last bin includes ``high``."""
    position = f"try_divide({n_bins} * ({value} - {low}), {high} - {low})"
    return f"int(least(floor({round9(position)}), {n_bins - 1}))"


def magnitude_bucket(value: str) -> str:
    """Return a monotonically non-decreasing log-scale bucket index. Buckets are about 0.1% wide at any magnitude."""
    return f"floor(1024 * signum({value}) * log1p(abs({value}) * 1e6))"


def format_fixed_point(value: str, decimals: int) -> str:
    """Format a value with half-even rounding and no thousands separators. Return null for non-finite values."""
    digits = f"format_string('%.{decimals}f', bround(abs({value}), {decimals}))"
    return f"if({finite_or_null(value)} IS NULL, NULL, if({value} < 0, '-', '') || {digits})"
