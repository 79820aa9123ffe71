"""Numeric column helpers: rounding, guarded ratios, exact sums and means.

Everything here returns a ``Column`` built from Spark's own expressions, so it stays
inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale used when money and ratios are summed exactly.  Six places keeps every cent
# and every four-place ratio exact while the running sum still fits a compact decimal.
EXACT_SCALE = 6

# A plain decimal number after trimming: optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, as NumPy does.

    The value is scaled, rounded with ``rint`` and scaled back, so ``0.125`` gives
    ``0.12`` and ``1.015`` (stored just below the tie) gives ``1.01``.
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into SQL null and keep every other value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_plain_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number after trimming, else null.

    Thousands separators (``1,200.00``), words (``CLOSED``), suffixes (``12d``) and
    ``NaN`` all give null, unlike a bare cast.
    """
    text = strip_text(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_exact(c: Column | str, scale: int = EXACT_SCALE) -> Column:
    """Cast a numeric column to a decimal so that sums do not depend on row order."""
    return _col(c).cast(DecimalType(24, scale))


def exact_sum(c: Column | str, scale: int = EXACT_SCALE) -> Column:
    """Sum of a floating column computed in decimal and returned as a double.

    Double addition depends on the order in which partitions meet; a decimal sum
    gives the same answer for any partitioning.  NaN counts as null.
    """
    return F.sum(to_exact(nan_to_null(c), scale)).cast("double")


def exact_mean(
    c: Column | str,
    places: int | None = None,
    scale: int = EXACT_SCALE,
    over: WindowSpec | None = None,
    without: WindowSpec | None = None,
) -> Column:
    """Mean of the non-null values, computed exactly and rounded half to even.

    Means of already rounded values often land exactly on a tie (``0.12345``);
    a floating mean then rounds either way depending on summation order.  Here the
    sum is exact, the division keeps 18 decimals and the final rounding is on the
    decimal, so ties go to even.  With ``over`` it is a window aggregate, which leaves
    out the rows of ``without``, a part of that window.
    """
    value = nan_to_null(c)

    def within(sums: Column) -> Column:
        if over is None:
            return sums
        return sums.over(over) if without is None else sums.over(over) - F.coalesce(sums.over(without), F.lit(0))

    total, count = within(F.sum(to_exact(value, scale))), within(F.count(value))
    total = total.cast(DecimalType(38, 18))
    count = count.cast(DecimalType(18, 0))
    mean = F.try_divide(total, count)
    if places is not None:
        mean = F.bround(mean, places)
    return mean.cast("double")


def percent_change(current: Column | str, prior: Column | str) -> Column:
    """``(current - prior) / |prior| * 100``; 0 when prior is 0; null when prior is null."""
    cur, pri = _col(current).cast("double"), _col(prior).cast("double")
    return (
        F.when(pri.isNull(), F.lit(None).cast("double"))
        .when(pri == 0, F.lit(0.0))
        .otherwise((cur - pri) / F.abs(pri) * F.lit(100.0))
    )
