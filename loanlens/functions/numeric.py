"""Numeric helpers: NaN handling, rounding and lenient money casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, so comparisons and means treat it as missing.

    Spark orders NaN above every number, so ``NaN > 0.5`` is true; the
    risk rules want NaN to behave like a missing value instead.
    """
    return F.nanvl(col, F.lit(None).cast("double"))


def round_half_away(col: Column, places: int = 4) -> Column:
    """Scale by 10^places, round half away from zero, scale back.

    Rounding the scaled value (rather than ``round(x, places)``) keeps the
    result identical to SQL engines that round the scaled double.
    """
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def coerce_amount(col: Column, default: float = 0.0) -> Column:
    """Lenient amount: unparseable text, NULL and NaN become ``default``."""
    as_double = col.try_cast("double")
    return F.coalesce(nan_to_null(as_double), F.lit(float(default)))
