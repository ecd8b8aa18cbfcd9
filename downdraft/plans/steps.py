"""Window calculations supported by ``add_series_columns``.

Each step has a ``term``: a Spark SQL expression over input columns and columns from earlier stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Shifted:
    """The term shifted by ``offset`` rows: a lead if positive, a lag if negative."""

    term: str
    offset: int


@dataclass(frozen=True)
class RollingMean:
    """Rolling mean of the term over the last ``rows`` rows; null unless the window has ``rows`` non-null values."""

    term: str
    rows: int


@dataclass(frozen=True)
class RollingStddev:
    """Rolling sample standard deviation, windowed like ``RollingMean``. Exactly 0 when all values are equal."""

    term: str
    rows: int


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum computed as ``decay * previous + term``. Starts at 0 and treats null terms as 0."""

    term: str
    decay: float = 1.0

    def extend(self, previous: float | None, range_value: float, n_rows: int) -> float:
        """Return the running total after a range of ``n_rows`` rows whose own total is ``range_value``."""
        return range_value + (previous or 0) * (
            1 if self.decay == 1 else self.decay**n_rows
        )


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum of the term."""

    term: str

    def extend(
        self, previous: float | None, range_value: float | None, n_rows: int
    ) -> float | None:
        return max(
            (value for value in (previous, range_value) if value is not None),
            default=None,
        )


Rolling = RollingMean | RollingStddev
Running = RunningSum | RunningMax
Step = Shifted | Rolling | Running
Stage = Mapping[str, Step]


def get_window_extent(stages: Sequence[Stage]) -> tuple[int, int]:
    """Return the number of preceding and following rows required by the stages' shifts and rolling windows."""
    preceding = following = 0
    for stage in stages:
        offsets = [step.offset for step in stage.values() if isinstance(step, Shifted)]
        offsets += [
            1 - step.rows for step in stage.values() if isinstance(step, Rolling)
        ]
        preceding -= min([0, *offsets])
        following += max([0, *offsets])
    return preceding, following
