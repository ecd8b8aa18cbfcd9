"""Base class for fitted models, and shared training options."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame

from downdraft.conventions import require_choice, require_positive
from downdraft.operators.scaling import Scaler


@dataclass(frozen=True)
class ModelOptions:
    """Training options that stay fixed during hyperparameter search.

    ``weighting`` controls how the drop network's loss applies the class imbalance weight: "uniform"
    applies it to every row, and "positive" only to price drops, which actually balances the classes.

    A network's training data is partitioned into blocks of about ``block_rows`` rows. Each block trains
    a replica, and the replicas are averaged after each epoch. Larger blocks mean more sequential steps
    per epoch and fewer tasks; a single block is equivalent to standard mini-batch training.

    Forests discretise each feature into at most ``max_bins`` bins, and split as many of a tree's nodes
    per pass as fit in ``split_memory_mb``.
    """

    seed: int = 42
    epochs: int = 100
    weighting: str = "uniform"
    block_rows: int = 4_096
    trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    split_memory_mb: int = 256
    kernel_features: int = 512

    def __post_init__(self) -> None:
        require_choice("weighting", self.weighting, ("uniform", "positive"))
        require_positive(
            **{
                name: value
                for name, value in asdict(self).items()
                if name not in ("seed", "weighting")
            }
        )


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """A fitted model bundled with its feature list and scaler, so it can score unscaled features."""

    stage: str
    name: str
    scaler: Scaler

    @abstractmethod
    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with a probability, a signed decision value or a percentage price drop."""

    @abstractmethod
    def save_parameters(self, path: str) -> dict[str, Any]:
        """Return JSON-serialisable model parameters, writing any that are too large for JSON under ``path``."""

    @classmethod
    @abstractmethod
    def restore(
        cls,
        stage: str,
        name: str,
        scaler: Scaler,
        parameters: dict[str, Any],
        path: str,
    ) -> Model:
        """Restore a model from the output of ``save_parameters``."""
