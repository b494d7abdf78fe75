"""Money arithmetic: exact decimals for amounts, half-even rounding for fits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY, TOTAL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="QUANTITYORDERED", price="PRICEEACH") -> Column:
    """Quantity times unit price as decimal(15,2); null when either is null."""
    return (_col(quantity) * _col(price)).cast(MONEY)


def total(amount) -> Column:
    """Sum of amounts as decimal(25,2); null over no non-null amount."""
    return F.sum(_col(amount)).cast(TOTAL)


def total_or_zero(amount) -> Column:
    """Sum of amounts as decimal(25,2), 0 when there is no non-null amount."""
    return F.coalesce(F.sum(_col(amount)), F.lit(0)).cast(TOTAL)


def round_half_even(value, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, as NumPy does.

    ``rint(x * 10^p) / 10^p`` rounds the scaled binary value; ``bround`` would
    round the exact binary expansion instead and differ on values such as 1.005.
    """
    scale = float(10 ** places)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)
