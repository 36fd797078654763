"""Exact money arithmetic.

Tables store amounts as doubles, but sums of doubles depend on row order and round half cents
incorrectly. Amounts are therefore converted to integer cents for summing, then converted back.

An amount can be large enough to overflow a decimal sum, for example a barcode in the price column.
Such amounts have no cent precision anyway. They are summed separately, as the "excess", so that no
valid row can make an aggregation fail.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double represents every integer below this exactly, with spare precision for rounding.
EXACT_AMOUNT_LIMIT = 1e15
# Sums of up to 10**14 amounts below this fit in a decimal.
_EXCESS_THRESHOLD = 1e21
# Nearly every price is an integer number of ticks (ten-thousandths). Tick arithmetic is exact, and
# several times cheaper than the decimal cast that other prices need.
_TICKS = "rint(unit_price * 10000)"
_HAS_WHOLE_TICKS = f"{_TICKS} / 10000 = unit_price"


def revenue() -> Column:
    """Return quantity times the decimal value of the unit price, rounded half-up to cents."""
    return F.expr(f"""
        CASE WHEN {_HAS_WHOLE_TICKS} AND {_TICKS} * quantity < {EXACT_AMOUNT_LIMIT:e}
             THEN floor(({_TICKS} * quantity + 50) / 100) / 100
             ELSE coalesce(double(round(quantity * try_cast(unit_price AS DECIMAL(27, 16)), 2)),
                           double(round(quantity * try_cast(unit_price AS DECIMAL(27, 6)), 2)),
                           quantity * unit_price)
        END""")


def to_exact_cents(amount: str) -> Column:
    """Convert an amount already rounded to cents to integer cents, or 0 if it counts as excess."""
    return F.expr(f"""
        CASE WHEN abs({amount}) * 100 < {EXACT_AMOUNT_LIMIT:e}
             THEN CAST(bigint(rint({amount} * 100)) AS DECIMAL(28, 0))
             WHEN abs({amount}) < {_EXCESS_THRESHOLD:e}
             THEN CAST(CAST({amount} AS DECIMAL(28, 2)) * 100 AS DECIMAL(28, 0))
             ELSE 0
        END""")


def excess(amount: str) -> Column:
    """Return the amount if it is too large to convert to cents, otherwise 0."""
    return F.expr(f"if(abs({amount}) < {_EXCESS_THRESHOLD:e}, 0, {amount})")


def from_cents(cents: Column) -> Column:
    """Convert cents to the double amount used in tables and reports."""
    return cents.cast("double") / 100


def revenue_cents(where: Column | None = None) -> Column:
    """Aggregate :func:`total_revenue` in whole cents, which still sum exactly as doubles."""
    cents, excess_sum = _sums("revenue", where)
    return cents.cast("double") + 100 * excess_sum


def total_revenue(where: Column | None = None, amount: str = "revenue") -> Column:
    """Sum an amount exactly, optionally filtered by ``where``. Return 0 if no rows match."""
    cents, excess_sum = _sums(amount, where)
    return from_cents(cents) + excess_sum


def mean_amount(cents: Column, count: Column) -> Column:
    """Return the mean of ``count`` amounts that sum to ``cents``, rounded half-up to cents."""
    return _rounded_quotient(cents, count, Decimal("0.01"))


def price_sum() -> Column:
    """Sum ``unit_price`` exactly, including fractional cents but excluding the prices covered by
    :func:`price_excess`."""
    fits_ticks = f"{_HAS_WHOLE_TICKS} AND {_TICKS} < {EXACT_AMOUNT_LIMIT:e}"
    tick_sum = f"sum(CAST(if({fits_ticks}, bigint({_TICKS}), 0) AS DECIMAL(20, 0)))"
    needs_decimal = f"NOT ({fits_ticks}) AND unit_price < {EXACT_AMOUNT_LIMIT:e}"
    decimal_sum = f"sum(CAST(if({needs_decimal}, unit_price, NULL) AS DECIMAL(37, 14)))"
    parts = f"{tick_sum} * 0.0001", f"zeroifnull({decimal_sum})"
    return F.expr(" + ".join(f"CAST({part} AS DECIMAL(37, 14))" for part in parts))


def price_excess() -> Column:
    """Sum the prices that are too large to have cent precision."""
    return F.expr(f"sum(if(unit_price < {EXACT_AMOUNT_LIMIT:e}, 0, unit_price))")


def mean_price(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` prices that sum to ``total``, rounded half-up to cents."""
    return _rounded_quotient(total, count, Decimal(1))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for whole numbers, to two decimals; null if ``total`` is 0."""
    decimals = (
        number.try_cast("decimal(28,0)") for number in (part, F.nullifzero(total))
    )
    estimate = F.round(100 * F.try_divide(part, total), 2)
    return F.coalesce(_rounded_quotient(*decimals, Decimal(100)), estimate)


def _sums(amount: str, where: Column | None) -> list[Column]:
    parts = to_exact_cents(amount), excess(amount)
    return [
        F.zeroifnull(F.sum(part if where is None else F.when(where, part)))
        for part in parts
    ]


def _rounded_quotient(dividend: Column, divisor: Column, factor: Decimal) -> Column:
    """Return ``factor * dividend / divisor`` to two decimals, rounding half away from zero.

    Decimal division already rounds its result, and double rounding can round up a value that is
    just below a half. Integer division avoids this by truncating after the third decimal.
    Quotients too large for a double to represent their decimals are returned unrounded.
    """
    estimate = dividend * float(factor) / divisor
    thousandths = F.call_function(
        "div", dividend, divisor * (Decimal("0.001") / factor)
    )
    rounded = (F.round(thousandths, -1) * Decimal("0.001")).cast("double")
    return F.when(F.abs(estimate) < EXACT_AMOUNT_LIMIT, rounded).otherwise(estimate)
