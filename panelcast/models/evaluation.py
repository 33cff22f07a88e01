"""Confusion matrix and derived classification metrics for a fitted model."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row

from panelcast.operators.metrics import confusion_cells

# Schema of the record returned by `Confusion.summary`.
SUMMARY_SCHEMA = (
    "confusion array<array<bigint>>, f1 double, accuracy double, "
    "weighted_precision double, weighted_recall double"
)


@dataclass(frozen=True, eq=False)
class Confusion:
    """Confusion matrix indexed as `counts[label][prediction]`. Metrics are None for empty input."""

    counts: np.ndarray

    @classmethod
    def from_cells(cls, cells: Iterable[Row], n_labels: int) -> "Confusion":
        counts = np.zeros((n_labels, n_labels), dtype=np.int64)
        for cell in cells:
            counts[int(cell.label), int(cell.prediction)] = cell.n_rows
        return cls(counts)

    @classmethod
    def of(cls, predictions: DataFrame, n_labels: int) -> "Confusion":
        return cls.from_cells(confusion_cells(predictions).collect(), n_labels)

    @classmethod
    def per_split(
        cls, predictions: DataFrame, splits: Sequence[str], n_labels: int
    ) -> dict[str, "Confusion"]:
        """Compute a confusion matrix for each requested `split` value in a single pass."""
        cells = confusion_cells(predictions, ["split"]).collect()
        return {
            split: cls.from_cells(
                (cell for cell in cells if cell.split == split), n_labels
            )
            for split in splits
        }

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())

    @property
    def class_sizes(self) -> np.ndarray:
        return self.counts.sum(axis=1)

    @property
    def accuracy(self) -> float | None:
        return self._per_row(self.counts.trace())

    @property
    def majority_share(self) -> float | None:
        """The baseline accuracy of always predicting the majority class."""
        return self._per_row(self.class_sizes.max())

    @property
    def weighted_precision(self) -> float | None:
        precision = self.counts.diagonal() / np.maximum(self.counts.sum(axis=0), 1)
        return self._per_row(precision @ self.class_sizes)

    @property
    def f1(self) -> float | None:
        denominator = np.maximum(self.class_sizes + self.counts.sum(axis=0), 1)
        return self._per_row(
            (2 * self.counts.diagonal() / denominator) @ self.class_sizes
        )

    def summary(self) -> dict[str, Any]:
        return {
            "confusion": self.counts.tolist(),
            "f1": self.f1,
            "accuracy": self.accuracy,
            "weighted_precision": self.weighted_precision,
            "weighted_recall": self.accuracy,
        }

    def _per_row(self, total: float) -> float | None:
        return float(total / self.n_rows) if self.n_rows else None
