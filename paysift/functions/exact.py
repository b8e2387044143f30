"""Exact money arithmetic.

Stored amounts carry whole cents, so running totals are kept as integer
cents: they are exact and independent of summation order (and therefore of
partitioning). Ratios and means of such totals are rounded half away from
zero with integer arithmetic, not by rounding an inexact double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Whole cents of a 2-decimal amount (null for NaN, null or out of range)."""
    return F.when(~F.isnan(amount), F.round(amount * F.lit(100.0)).try_cast("long"))


def half_away_quotient(num: Column, den: Column, scale: int = 2) -> Column:
    """round(num / den, scale) half away from zero, exactly, for integral num and den != 0.

    Decimals take many times as long as longs, so they are left to numbers
    that longs can't hold.
    """
    factor = 2 * 10 ** scale
    small = (F.abs(num.cast("double")) < F.lit(2.0 ** 62 / factor)) & (F.abs(den.cast("double")) < F.lit(2.0 ** 61))
    n, d = num.try_cast("long"), den.try_cast("long")
    quick = F.call_function("div", F.abs(n) * F.lit(factor).cast("long") + F.abs(d), F.abs(d) * F.lit(2).cast("long"))
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    a = F.abs(n) * F.lit(factor) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = F.when(small, quick).otherwise(((a - F.pmod(a, b)) / b).cast("long"))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10 ** scale))


def country_mean_features(amount: Column, prior_cents: Column, prior_count: Column, prior_nan: Column) -> dict:
    """Mean of earlier amounts of the country and the ratio of the amount to it.

    country_avg_amount: the exact mean rounded to 2 decimals (own amount when
    there is no earlier row); user_country_ratio: amount / mean rounded to 2
    decimals when the mean is positive, else 1.0. A NaN among earlier
    amounts makes the mean NaN.
    """
    has_prior = prior_count > F.lit(0)
    mean = F.when(prior_nan, F.lit(float("nan"))).when(
        has_prior, prior_cents.cast("double") / (prior_count.cast("double") * F.lit(100.0))
    ).otherwise(amount)
    avg = F.when(prior_nan, F.lit(float("nan"))).when(
        has_prior, half_away_quotient(prior_cents, prior_count * F.lit(100), 2)
    ).otherwise(F.round(amount, 2))
    own_cents = cents(amount)
    exact_ratio = half_away_quotient(own_cents.cast("decimal(19,0)") * prior_count.cast("decimal(16,0)"), prior_cents, 2)
    positive = F.when(prior_nan, F.lit(False)).when(has_prior, prior_cents > 0).otherwise(
        ~F.isnan(amount) & (amount > 0))
    ratio = (F.when(~positive, F.lit(1.0))
             .when(~has_prior, F.lit(1.0))
             .when(own_cents.isNull(), F.lit(float("nan")))
             .otherwise(exact_ratio))
    return {"country_mean": mean, "country_avg_amount": avg, "user_country_ratio": ratio}
