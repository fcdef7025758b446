"""Vectorized quantiles and population stability index (PSI) for many samples from one time series.

Values are encoded as dense ranks into the series' distinct ``levels``. Each sample is then one row in a matrix of
small integers, which is fast to sort. Missing values use the sentinel rank ``len(levels)``.
"""

from typing import NamedTuple

import numpy as np

PSI_BINS = 10
MIN_BIN_FRACTION = 1e-6


class PsiResult(NamedTuple):
    """Current and reference sample sizes and their PSI, which is NaN where either sample is too small."""

    n_current: np.ndarray
    n_reference: np.ndarray
    psi: np.ndarray


def rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct non-NaN values and the dense rank of each input value."""
    levels = np.unique(values[~np.isnan(values)])
    return levels, np.searchsorted(levels, values).astype(np.int32)


def round9(values: np.ndarray) -> np.ndarray:
    """Round to nine decimals, exactly matching the ``round9`` SQL expression."""
    return np.where(
        np.abs(values) < 9e6, np.rint(values.clip(-9e6, 9e6) * 1e9) / 1e9, values
    )


def interpolate(
    levels: np.ndarray, samples: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Linearly interpolate sorted samples at fractional positions, returning NaN where values are missing."""
    levels = np.append(levels, np.nan)
    lower = levels[np.take_along_axis(samples, np.floor(positions).astype(int), axis=1)]
    upper = levels[np.take_along_axis(samples, np.ceil(positions).astype(int), axis=1)]
    return lower + (upper - lower) * (positions % 1)


def sample_sizes(samples: np.ndarray, null_rank: int) -> np.ndarray:
    """Count the non-missing values in each sorted sample, returning a column vector."""
    return np.where(
        samples[:, -1] == null_rank,
        (samples == null_rank).argmax(axis=1),
        samples.shape[1],
    )[:, None]


def counts_below(samples: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each sorted sample, count the values below each rank in the matching row of ``ranks``.

    Adding an increasing offset to each row makes the flattened matrix sorted, so one ``searchsorted`` call suffices.
    """
    row_idx = np.arange(len(samples))[:, None]
    stride = 1 + max(int(samples[:, -1].max()), int(ranks.max()))
    dtype = np.int32 if len(samples) * stride < 2**31 else np.int64
    offsets = dtype(row_idx * stride)
    return (
        np.searchsorted((samples + offsets).ravel(), dtype(ranks) + offsets)
        - row_idx * samples.shape[1]
    )


def compute_psi(
    levels: np.ndarray,
    reference: np.ndarray,
    current: np.ndarray,
    min_reference_size: int = 1,
) -> PsiResult:
    """Compute the PSI of each sorted current sample, binned by the deciles of its sorted reference sample."""
    null_rank = len(levels)
    n_current = sample_sizes(current, null_rank)
    n_reference = sample_sizes(reference, null_rank)
    last_idx = np.maximum(n_reference - 1, 0)
    edges = round9(
        interpolate(levels, reference, np.arange(PSI_BINS + 1) * last_idx / PSI_BINS)
    )
    # Ignore inner edges equal to the min or max. Like duplicate edges, they leave empty bins that add zero to the PSI.
    inner = edges[:, 1:-1]
    cuts = np.where(
        inner == edges[:, -1:], null_rank, np.searchsorted(round9(levels), inner)
    ) * (inner > edges[:, :1])
    observed, expected = (
        np.maximum(
            np.diff(counts_below(samples, cuts), prepend=0, append=size)
            / np.maximum(size, 1),
            MIN_BIN_FRACTION,
        )
        for samples, size in ((current, n_current), (reference, n_reference))
    )
    psi = ((observed - expected) * np.log(observed / expected)).sum(axis=1)
    has_enough_data = (n_current > 0) & (n_reference >= max(min_reference_size, 1))
    return PsiResult(
        n_current[:, 0], n_reference[:, 0], np.where(has_enough_data[:, 0], psi, np.nan)
    )


def sample_indices(
    rng: np.random.Generator, population: int, size: int, count: int
) -> np.ndarray:
    """Draw ``count`` uniform samples without replacement using Floyd's algorithm, and shuffle each sample."""
    row_offsets = np.arange(count) * population
    is_selected = np.zeros(count * population, bool)
    upper_bounds = np.arange(population - size, population)
    draws = (rng.random((size, count)) * (upper_bounds[:, None] + 1)).astype(
        np.intp
    ) + row_offsets
    for draw, upper_bound in zip(draws, upper_bounds):
        np.copyto(draw, row_offsets + upper_bound, where=is_selected.take(draw))
        is_selected[draw] = True
    return rng.permuted((draws - row_offsets).T, axis=1)
