"""Price, discount and ratio arithmetic of the sales marts."""

from pyspark.sql import Column, functions as F

MONEY = "decimal(38,3)"


def capped_discount(price: Column, rate: Column, cap: Column, matched: Column) -> Column:
    """Discount money per unit: the smaller of rate x price and the cap.

    Zero when no promotion matched or when price, rate or cap is NULL. Both
    arguments are guarded because a NULL must not fall through to the other one.
    """
    raw = rate * price
    ok = matched & price.isNotNull() & rate.isNotNull() & cap.isNotNull()
    return F.when(ok, F.least(raw, cap.cast("decimal(20,0)"))).otherwise(F.lit(0)).cast(MONEY)


def cap_binds(price: Column, rate: Column, cap: Column) -> Column:
    """True where rate x price exceeds the cap, so the cap sets the discount."""
    return (rate * price) > cap


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the divisor is 0 or NULL."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def margin_pct(revenue: Column, cost: Column) -> Column:
    """(revenue - cost) / revenue x 100 as double, NULL on a zero or NULL revenue."""
    return safe_ratio(revenue - cost, revenue) * 100.0
