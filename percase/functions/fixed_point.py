"""Fixed-point arithmetic for deterministic, order-independent sums.

A floating-point sum varies in its low-order bits with partitioning, and subtracting a term does not
exactly reverse adding it. Spark's high-precision decimals avoid this, but need an object allocation
and a string conversion per row. These components are primitives, so sums stay in generated code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from percase.functions.text import as_column

STORED_TYPE = "struct<blocks: double, units: bigint, micros: bigint, picos: bigint>"

_BLOCK = 2.0**30
_MILLION = 1e6


class FixedPoint(NamedTuple):
    """A number with 12 decimal places: ``blocks`` of 2 ** 30, ``units`` and two fractional parts.

    A double that is the closest representation of a decimal with up to six places, such as 0.1, is
    treated as that decimal. Other values are rounded to 12 places. The fractional parts support
    sums of 10 ** 13 terms. Sums are exact while the total magnitude is below 10 ** 24. Beyond that,
    only ``blocks`` is rounded, so a large term never absorbs a small one. NaN and infinities
    propagate.
    """

    blocks: Column
    units: Column
    micros: Column
    picos: Column

    @classmethod
    def of(cls, value: Column | str) -> FixedPoint:
        """Convert a numeric column to fixed point. All parts are null for null input."""
        value = as_column(value).cast("double")
        rounded = F.rint(value)
        blocks = F.rint(value / _BLOCK)
        raw_micros = (value - rounded) * _MILLION
        micros = F.rint(raw_micros)
        fits_six_decimals = F.rint(value * _MILLION) / _MILLION == value
        picos = F.when(fits_six_decimals, 0.0).otherwise(
            F.rint((raw_micros - micros) * _MILLION)
        )
        low_order_parts = rounded - blocks * _BLOCK, micros, picos
        return cls(blocks, *[part.try_cast("long") for part in low_order_parts])

    @classmethod
    def from_stored(cls, parts: Column | str) -> FixedPoint:
        """Unpack a struct column created by :meth:`stored`."""
        return cls(*[as_column(parts)[name] for name in cls._fields])

    def stored(self) -> Column:
        """Pack the parts into a struct column of ``STORED_TYPE``."""
        return F.struct(*[part.alias(name) for name, part in self._asdict().items()])

    def plus(self, other: FixedPoint) -> FixedPoint:
        """Add two fixed-point numbers."""
        return FixedPoint(
            *[left + right for left, right in zip(self, other, strict=True)]
        )

    def negated(self) -> FixedPoint:
        """Return the negated value, which retracts this number when added to a sum."""
        return FixedPoint(*[-part for part in self])

    def summed(self, window: WindowSpec | None = None) -> FixedPoint:
        """Sum over the group, or over ``window`` if given. Return null if there are no values."""
        return FixedPoint(
            *[F.sum(part).over(window) if window else F.sum(part) for part in self]
        )

    def value(self) -> Column:
        """Convert the number to a double."""
        total_micros = (self.blocks * _BLOCK + self.units) * _MILLION + self.micros
        # For very large values the other parts are negligible, and scaling up could overflow.
        return (
            F.when(F.abs(self.blocks) > 1e100, self.blocks * _BLOCK)
            .when(self.picos == 0, total_micros / _MILLION)
            .otherwise((total_micros * _MILLION + self.picos) / _MILLION**2)
        )
