"""Configuration shared by all jobs. Defaults can be overridden in code or from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds for gauge histories, readings and requests."""

    default_start_date: date = date(1944, 1, 1)
    default_min_rows: int = 25_000
    recent_rows: int = 365
    max_null_share: float = 0.01
    max_stale_days: int = 3
    max_flow_cfs: float = 100_000
    max_precip_mm: float = 500
    min_temp_c: float = -60
    max_temp_c: float = 60


@dataclass(frozen=True)
class SplitSizes:
    """Sizes of the test set and the purge gap before it, and the number of cross-validation folds.

    The purge gap must exceed the longest lag, or training labels leak into the test features.
    """

    test_rows: int = 365
    purge_rows: int = 31
    folds: int = 5


@dataclass(frozen=True)
class MonitorLimits:
    """Window sizes and alert thresholds for monitoring.

    The keys of ``psi_limits`` are the monitored columns. ``reference_years=0`` gives the seasonal reference an
    unlimited lookback.
    """

    pi_window_rows: int = 90
    pi_threshold: float = 0.0
    max_model_age_days: float = 30
    drift_window_days: int = 90
    reference_pad_days: int = 7
    reference_years: int = 10
    min_values: int = 30
    anomaly_quantile: float = 0.99
    drift_alarm_share: float = 0.25
    textbook_psi_limit: float = 0.2
    psi_limits: Mapping[str, float] = field(
        default_factory=lambda: {
            "flow_cfs": 2.5,
            "precip_mm": 0.5,
            "tmax_c": 0.6,
            "tmin_c": 1.0,
        }
    )


@dataclass(frozen=True)
class PromotionPolicy:
    """A candidate replaces the champion unless it is worse in ``metric`` by more than ``tolerance``."""

    metric: str = "pi"
    tolerance: float = 0.02

    def __post_init__(self) -> None:
        if self.metric not in ("pi", "nse", "rmse", "mae"):
            raise ValueError(f"unknown promotion metric: {self.metric!r}")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted tree learner.

    ``min_child_weight`` is the minimum number of rows per leaf, ``subsample`` and ``colsample_bytree`` are the
    fractions of rows and features sampled per tree, and ``reg_lambda`` is the L2 penalty on leaf values. Each tree
    gets ``cuts_per_predictor`` new candidate thresholds per feature; higher values give finer splits but train slower.

    With ``from_persistence``, boosting starts from an extra tree for the persistence baseline (tomorrow equals
    today). The remaining trees fit the daily change, so the model can extrapolate beyond the training range.
    """

    max_depth: int = 5
    min_child_weight: int = 4
    subsample: float = 0.809
    colsample_bytree: float = 0.943
    reg_lambda: float = 11.33
    learning_rate: float = 0.0452
    n_estimators: int = 300
    cuts_per_predictor: int = 4
    from_persistence: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        is_valid = (
            1 <= self.max_depth <= 12
            and self.min_child_weight >= 1
            and 0 < self.subsample <= 1
            and 0 < self.colsample_bytree <= 1
            and self.reg_lambda >= 0
            and 0 < self.learning_rate <= 1
            and self.n_estimators >= 1
            and self.cuts_per_predictor >= 1
        )
        if not is_valid:
            raise ValueError(f"tree settings out of range: {self}")


@dataclass(frozen=True)
class Config:
    """Top-level configuration for a deployment."""

    quality: QualityLimits = field(default_factory=QualityLimits)
    split: SplitSizes = field(default_factory=SplitSizes)
    monitor: MonitorLimits = field(default_factory=MonitorLimits)
    promotion: PromotionPolicy = field(default_factory=PromotionPolicy)

    @classmethod
    def from_toml(cls, text: str) -> Config:
        """Override the defaults with the TOML sections ``quality``, ``split``, ``monitor`` and ``promotion``."""
        defaults = cls()
        sections = tomllib.loads(text)
        if unknown := sorted(set(sections) - set(vars(defaults))):
            raise ValueError(f"unknown configuration sections: {unknown}")
        return cls(
            **{
                name: replace(getattr(defaults, name), **overrides)
                for name, overrides in sections.items()
            }
        )


DEFAULTS = Config()
