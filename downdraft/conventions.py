"""Names and default values shared across the library."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

BAR_KEY = ("bar_id", "symbol", "ts")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# Label look-ahead horizons in bars, and the percentage decline that counts as a drop.
HORIZONS = (1, 3, 5)
DROP_PCT = 5

CLASSIFICATION = "classification"
REGRESSION = "regression"

# Models for each stage. Score ties are broken in favour of the model listed first.
CLASSIFIERS = ("logistic", "svm", "forest", "network")
REGRESSORS = ("linear", "forest", "network")

# Columns added by datasets, models and reports. Feature names must not collide with these.
RESERVED_NAMES = (
    *BAR_KEY,
    *"actual bar_no close config_no epoch features future_drop_pct horizon label model model_id".split(),
    *"predicted_drop_pct prediction probability score split target".split(),
)


class DecisionThresholds(NamedTuple):
    """Thresholds that a classifier's output must exceed to count as a drop in reports and in published flags."""

    evaluation: float
    flagging: float


DEFAULT_THRESHOLDS = DecisionThresholds(evaluation=0.5, flagging=0.5)
NETWORK_THRESHOLDS = DecisionThresholds(evaluation=0.4, flagging=0.6)


def column_names(
    headers: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map CSV headers to unique snake_case names: ``Stock Splits`` to ``stock_splits``, ``Gain%`` to ``gain_pct``."""
    names, used = {}, {*RESERVED_NAMES, *reserved}
    for header in headers:
        stem = "_".join(re.findall(r"[a-z0-9]+", header.lower().replace("%", " pct ")))
        stem = (
            stem if re.match(r"(?!later_)[a-z]", stem) else f"column_{stem}".rstrip("_")
        )
        names[header] = next(
            name
            for n in count(1)
            if (name := stem if n == 1 else f"{stem}_{n}") not in used
        )
        used.add(names[header])
    return names


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks the columns {missing}; it has {df.columns}")


def require_positive(**settings: float | Sequence[float]) -> None:
    """Reject non-positive numbers, and lists that are empty or contain duplicates."""
    for name, setting in settings.items():
        values = list(setting) if isinstance(setting, Sequence) else [setting]
        if not values:
            raise ValueError(f"{name} must not be empty")
        if min(values) <= 0:
            raise ValueError(f"{name} must be positive, got {setting}")
        if len(set(values)) < len(values):
            raise ValueError(f"{name} must not repeat a value, got {setting}")


def require_choice(name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {list(choices)}, got {value!r}")
