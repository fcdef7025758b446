"""Statistical randomness tests for tokens, implemented as Spark expressions.

Secret keys are sampled uniformly from their encoding's alphabet. Words, identifiers and paths are not: they have more
repeated characters, fewer transitions between digits, uppercase and lowercase, or ascending sequences.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugecast.llm.frames import chunk_text, bind_once

CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# Approximate index of coincidence of natural text, which is taken to be at least twice that of a random key.
TEXT_COINCIDENCE = 0.06
# Natural text has at most about half as many character class transitions as a random key.
TEXT_CHANGE_RATIO = 0.5
# The sum of the three squared z-scores exceeds this value for 0.1% of random tokens.
RANDOMNESS_CRITICAL_VALUE = 16.27
# Compare adjacent characters within chunks of this length to avoid splitting a huge token into one character array.
CHUNK_LENGTH = 4096


@dataclass(frozen=True)
class Encoding:
    """A named alphabet, ordered by symbol value."""

    name: str
    alphabet: str

    def as_column(self) -> Column:
        """Return the encoding as a struct, with the probabilities that two and three random symbols share a class."""
        class_probs = [
            len(re.findall(char_class, self.alphabet)) / len(self.alphabet)
            for char_class in CHARACTER_CLASSES
        ]
        fields = {
            **vars(self),
            "two_alike": sum(p**2 for p in class_probs),
            "three_alike": sum(p**3 for p in class_probs),
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("hex", string.digits + "abcdef"),
    Encoding("hex", string.digits + "ABCDEF"),
    Encoding("base32", string.ascii_uppercase + "234567"),
    Encoding("base36", string.digits + string.ascii_uppercase),
    Encoding("base36", string.digits + string.ascii_lowercase),
    Encoding("base62", string.digits + string.ascii_uppercase + string.ascii_lowercase),
    Encoding(
        "base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    ),
    Encoding(
        "base64url",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
    ),
)


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet containing all of the token's characters, or null if none does."""
    candidates = (
        F.when(token.rlike(f"^[{re.escape(e.alphabet)}]++$"), e.as_column())
        for e in ENCODINGS
    )
    return F.coalesce(*candidates)


def compute_randomness_scores(token: Column, encoding: Column) -> Column:
    """Compute ``uniformity``, ``runs`` and ``serial`` z-scores, each approximately standard normal for a random token."""
    return F.struct(
        _chi_squared_score(_chi_squared(token, encoding.alphabet), encoding).alias(
            "uniformity"
        ),
        _runs_score(_count_class_transitions(token), token, encoding).alias("runs"),
        _serial_correlation_score(token, encoding.alphabet).alias("serial"),
    )


def natural_text_p_value(token: Column) -> Column:
    """Return the probability that natural text of the same length and alphabet looks at least as random as the token.

    Natural text scores high on the uniformity test and low on the runs test. The gap grows with length, so short tokens
    cannot have small p-values. Returns 1 if the token matches no encoding or fails the randomness tests.
    """

    def compute_p_value(encoding: Column) -> Column:
        alphabet_size = F.length(encoding.alphabet)
        n_pairs = _count_adjacent_pairs(token)
        text_chi_squared = (
            alphabet_size
            - 1
            + n_pairs * (F.greatest(alphabet_size * TEXT_COINCIDENCE, F.lit(2.0)) - 1)
        )
        text_transitions = n_pairs * (1 - encoding.two_alike) * TEXT_CHANGE_RATIO
        expected = _chi_squared_score(text_chi_squared, encoding) - _runs_score(
            text_transitions, token, encoding
        )
        return bind_once(
            compute_randomness_scores(token, encoding),
            lambda z: F.when(
                z.uniformity**2 + z.runs**2 + z.serial**2 <= RANDOMNESS_CRITICAL_VALUE,
                normal_cdf((z.uniformity - z.runs - expected) / sqrt(2)),
            ),
        )

    return F.coalesce(bind_once(infer_encoding(token), compute_p_value), F.lit(1.0))


def apply_benjamini_hochberg(
    test_results: Column, false_discovery_rate: float
) -> Column:
    """Filter an array of structs with ``p`` and ``weight`` fields using the weighted Benjamini-Hochberg procedure.

    Weights redistribute statistical power without increasing the false discovery rate (Genovese et al., 2006).
    """

    def select_significant(tests: Column, total_weight: Column) -> Column:
        sorted_p_values = F.array_sort(
            F.transform(tests, lambda test: test.p / test.weight)
        )
        passing = F.filter(
            sorted_p_values,
            lambda value, rank: value * total_weight
            <= (rank + 1) * false_discovery_rate,
        )
        return bind_once(
            F.array_max(passing),
            lambda cutoff: F.filter(tests, lambda test: test.p / test.weight <= cutoff),
        )

    return bind_once(
        test_results,
        lambda tests: bind_once(
            _array_sum(tests.weight), lambda total: select_significant(tests, total)
        ),
    )


def normal_cdf(x: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    # Coefficients from Abramowitz and Stegun, formula 26.2.17.
    scale = 0.2316419
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

    def approximate_cdf(z: Column) -> Column:
        series = reduce(
            lambda acc, c: (acc + c) / (1 + scale * F.abs(z)),
            reversed(coefficients),
            F.lit(0.0),
        )
        tail = F.exp(-z * z / 2) / F.sqrt(2 * F.pi()) * series
        return F.when(z < 0, tail).otherwise(1 - tail)

    return bind_once(x, approximate_cdf)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _sum_over_chunks(token: Column, statistic: Callable[[Column], Column]) -> Column:
    return _array_sum(F.transform(chunk_text(token, CHUNK_LENGTH), statistic))


def _count_adjacent_pairs(token: Column) -> Column:
    return F.length(token) - F.ceil(F.length(token) / CHUNK_LENGTH)


def _chi_squared(token: Column, alphabet: Column) -> Column:
    length = F.length(token)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.length(F.replace(token, symbol))) ** 2,
    )
    return _array_sum(squared_counts) * F.length(alphabet) / length - length


def _chi_squared_score(statistic: Column, encoding: Column) -> Column:
    """Convert a chi-squared statistic to an approximate z-score using the Wilson-Hilferty transformation."""
    degrees_of_freedom = F.length(encoding.alphabet) - 1
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _count_class_transitions(token: Column) -> Column:
    run_pattern = F.lit("|".join(f"{char_class}+" for char_class in CHARACTER_CLASSES))
    return _sum_over_chunks(token, lambda chunk: F.regexp_count(chunk, run_pattern) - 1)


def _runs_score(n_transitions: Column, token: Column, encoding: Column) -> Column:
    n_pairs = _count_adjacent_pairs(token)
    p_same_class = encoding.two_alike
    variance = n_pairs * p_same_class * (1 - p_same_class) + 2 * (n_pairs - 1) * (
        encoding.three_alike - p_same_class**2
    )
    return (n_transitions - n_pairs * (1 - p_same_class)) / F.sqrt(variance)


def _serial_correlation_score(token: Column, alphabet: Column) -> Column:
    alphabet_size = F.length(alphabet)

    def sum_adjacent_products(chunk: Column) -> Column:
        centred = F.transform(
            F.split(chunk, ""),
            lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
        )
        return bind_once(
            centred,
            lambda x: _array_sum(
                F.transform(F.slice(x, 2, F.size(x)), lambda value, i: value * x[i])
            ),
        )

    return _sum_over_chunks(token, sum_adjacent_products) / (
        (alphabet_size**2 - 1) / 12 * F.sqrt(_count_adjacent_pairs(token))
    )
