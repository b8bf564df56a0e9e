"""Bucket numeric values into labelled bands."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import lit, signum, try_element_at, when

from tallyworks.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous intervals between ascending ``edges``; the outer edges may be infinite.

    With ``closed="left"`` a band is ``[low, high)``. With ``closed="right"`` it is
    ``(low, high]``, and the first band also includes the lowest edge. Null and out-of-range
    values get a null index and label.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: Literal["left", "right"] = "left"

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "Bands need ascending edges, and one more edge than labels."
            )

    def order(self, column: ColumnOrName) -> Column:
        """Return the 1-based index of the value's band."""
        value = as_column(column)
        band_index = when(value < self.edges[0], None)
        for i, high in enumerate(self.edges[1:], start=1):
            band_index = band_index.when(
                value < high if self.closed == "left" else value <= high, i
            )
        return band_index

    def label_of_order(self, band_index: ColumnOrName) -> Column:
        """Return the label for a 1-based band index."""
        return try_element_at(lit(list(self.labels)), as_column(band_index))

    def label(self, column: ColumnOrName) -> Column:
        """Return the label of the value's band."""
        return self.label_of_order(self.order(column))


def classify_sign(
    column: ColumnOrName,
    labels: tuple[str, str, str] = ("negative", "zero", "positive"),
) -> Column:
    """Label a number as negative, zero or positive; return null for a missing value."""
    sign = signum(column)
    negative, zero, positive = labels
    return when(sign == -1, negative).when(sign == 0, zero).when(sign == 1, positive)
