"""Histogram bin definitions and expressions that map a value to its bin index.

Left-closed bins are ``[lo, hi)``, except the last, which is ``[lo, hi]``. Right-closed bins are
``(lo, hi]``, so the lowest edge is excluded. Null, NaN and out-of-range values get a null index.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, least, lit, sequence, transform, when

ClosedSide = Literal["left", "right"]


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` bins of equal width. The bounds are numbers, or columns if derived from the data."""

    lo: float | Column
    hi: float | Column
    count: int
    closed: ClosedSide = "left"

    def __post_init__(self) -> None:
        _validate_closed_side(self.closed)
        if self.count < 1:
            raise ValueError(f"need at least one bin, got {self.count}")
        has_literal_bounds = not isinstance(self.lo, Column) and not isinstance(
            self.hi, Column
        )
        if has_literal_bounds and self.lo > self.hi:
            raise ValueError(f"lo must not exceed hi, got {self.lo} and {self.hi}")

    def edge_array(self) -> Column:
        edge_indices = sequence(lit(0), lit(self.count))
        return transform(
            edge_indices, lambda i: self.lo + i * 1.0 * (self.hi - self.lo) / self.count
        )

    def index(self, value: Column) -> Column:
        # Multiply before dividing to avoid rounding errors for integers that fall on a bin edge.
        position = (value.cast("double") - self.lo) * self.count / (self.hi - self.lo)
        if self.closed == "right":
            index = when((value > self.lo) & (value <= self.hi), ceil(position) - 1)
        else:
            index = when(value == self.hi, self.count - 1).when(
                value.between(self.lo, self.hi),
                least(floor(position), lit(self.count - 1)),
            )
        return index.cast("int")


@dataclass(frozen=True)
class EdgeBins:
    """Bins defined by explicit, strictly increasing edges."""

    edges: tuple[float, ...]
    closed: ClosedSide = "left"

    def __post_init__(self) -> None:
        _validate_closed_side(self.closed)
        if len(self.edges) < 2 or any(lo >= hi for lo, hi in pairwise(self.edges)):
            raise ValueError(f"need two or more ascending edges, got {self.edges}")

    @property
    def count(self) -> int:
        return len(self.edges) - 1

    def edge_array(self) -> Column:
        return lit([float(edge) for edge in self.edges])

    def index(self, value: Column) -> Column:
        def is_below(edge: float) -> Column:
            return value <= edge if self.closed == "right" else value < edge

        lowest, *inner_edges, highest = self.edges
        index = when(is_below(lowest), None)
        for i, edge in enumerate(inner_edges):
            index = index.when(is_below(edge), i)
        return index.when(value <= highest, self.count - 1)


Bins = EqualWidthBins | EdgeBins


def _validate_closed_side(closed: str) -> None:
    if closed not in get_args(ClosedSide):
        raise ValueError(f"closed must be 'left' or 'right', got {closed!r}")
