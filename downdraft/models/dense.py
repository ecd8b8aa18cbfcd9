"""Dense-layer models: neural networks, and single-layer logistic and linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import CLASSIFICATION, require_columns
from downdraft.models.base import Model
from downdraft.models.layers import Network
from downdraft.operators.reshape import double_array
from downdraft.operators.scaling import Scaler, sql_double
from downdraft.plans.blocks import to_matrix

NORM_FIELDS = ("norm_mean", "norm_var", "norm_gain", "norm_shift")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * z)


@dataclass(frozen=True, eq=False)
class DenseModel(Model):
    """A dense network with a sigmoid output for classification or a linear output for regression."""

    network: Network

    @classmethod
    def one_layer(
        cls,
        stage: str,
        name: str,
        scaler: Scaler,
        coefficients: np.ndarray,
        intercept: float,
    ) -> DenseModel:
        return cls(
            stage,
            name,
            scaler,
            Network(
                [len(coefficients), 1], [False], np.append(coefficients, intercept)
            ),
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        require_columns(df, self.scaler.features)
        return df.withColumn(output_col, self.output())

    def output(self) -> Column:
        """Build the scoring expression over the feature columns. A single layer without batch norm needs no UDF."""
        if self.network.normalised != (False,):
            return predict_all([self])[0]
        *coefficients, intercept = map(sql_double, self.network.values)
        terms = (
            f"{coefficient} * {x}"
            for coefficient, x in zip(
                coefficients, self.scaler.scaled_sql(), strict=True
            )
        )
        raw_score = F.expr(" + ".join([intercept, *terms]))
        return (
            1 / (1 + F.exp(-raw_score)) if self.stage == CLASSIFICATION else raw_score
        )

    def scale(self, matrix: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        """Select and standardise the model's features from an unscaled matrix with the given ``columns``."""
        features = matrix[:, [columns.index(name) for name in self.scaler.features]]
        return (features - np.array(self.scaler.means)) / np.array(self.scaler.scales)

    def predict(self, matrix: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        raw_scores = self.network.with_values(
            self.network.values.astype(float)
        ).predict(self.scale(matrix, columns))
        return sigmoid(raw_scores) if self.stage == CLASSIFICATION else raw_scores

    def layer_records(self) -> list[dict[str, Any]]:
        """Serialise the layers for the ``saved_models`` table, with one row of weights per unit."""
        return [
            {"weights": weights.T.tolist(), "bias": bias.tolist()}
            | dict.fromkeys(NORM_FIELDS)
            | dict(zip(NORM_FIELDS, norm.tolist()))
            for weights, bias, norm in self.network.layers
        ]

    @classmethod
    def from_layer_records(
        cls, stage: str, name: str, scaler: Scaler, records: Sequence[dict[str, Any]]
    ) -> DenseModel:
        widths = [len(scaler.features), *(len(record["bias"]) for record in records)]
        network = Network(
            widths, [record["norm_mean"] is not None for record in records]
        )
        for (weights, bias, norm), record in zip(network.layers, records, strict=True):
            weights[:], bias[:] = np.transpose(record["weights"]), record["bias"]
            for row, field in zip(norm, NORM_FIELDS):
                row[:] = record[field]
        return cls(stage, name, scaler, network)

    def save_parameters(self, path: str) -> dict[str, Any]:
        return {"layers": self.layer_records()}

    @classmethod
    def restore(
        cls,
        stage: str,
        name: str,
        scaler: Scaler,
        parameters: dict[str, Any],
        path: str,
    ) -> DenseModel:
        return cls.from_layer_records(stage, name, scaler, parameters["layers"])


def input_columns(models: Sequence[Model]) -> list[str]:
    return list(
        dict.fromkeys(name for model in models for name in model.scaler.features)
    )


def predict_all(models: Sequence[DenseModel]) -> Column:
    """Return an array column with each model's score, transferring the features to Python only once."""
    columns = input_columns(models)

    @F.arrow_udf("array<double>")
    def predict_batch(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        scores = np.column_stack(
            [model.predict(matrix, columns) for model in models]
        ).ravel()
        offsets = np.arange(0, len(scores) + 1, len(models), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(scores, from_pandas=True))

    return (
        predict_batch(double_array(columns))
        if models
        else F.array().cast("array<double>")
    )


def predict_selected(models: Sequence[DenseModel], model_index: Column) -> Column:
    """Score each row with the model at its ``model_index`` in ``models``."""
    columns = input_columns(models)

    @F.arrow_udf("double")
    def predict_batch(model_indices: pa.Array, features: pa.Array) -> pa.Array:
        indices = model_indices.to_numpy()
        matrix = to_matrix(features)
        scores = np.empty(len(matrix))
        for index in np.unique(indices):
            scores[indices == index] = models[index].predict(
                matrix[indices == index], columns
            )
        return pa.array(scores, from_pandas=True)

    return (
        predict_batch(model_index, double_array(columns))
        if models
        else F.lit(None).cast("double")
    )
