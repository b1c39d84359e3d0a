"""Bin numeric values into contiguous bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from safetylake.functions.sql import Scalar, literal


@dataclass(frozen=True)
class Bands:
    """Bins defined by n ascending cut points and n + 1 labels. By default, a boundary value falls in the upper band."""

    cuts: Sequence[float]
    labels: Sequence[Scalar]
    cut_in_lower_band: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1 or list(self.cuts) != sorted(
            self.cuts
        ):
            raise ValueError(
                "bands need ascending cuts and exactly one more label than cuts"
            )

    def label(self, value: str, missing: Scalar = "Unknown") -> str:
        """Return a CASE expression that maps ``value`` to its band label, or to ``missing`` if it is null."""
        comparison_op = "<=" if self.cut_in_lower_band else "<"
        branches = "".join(
            f" WHEN {value} {comparison_op} {literal(cut)} THEN {literal(label)}"
            for cut, label in zip(self.cuts, self.labels[:-1], strict=True)
        )
        return f"CASE WHEN {value} IS NULL THEN {literal(missing)}{branches} ELSE {literal(self.labels[-1])} END"
