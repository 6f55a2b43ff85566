"""Marketing KPIs with exact decimal rounding.

Ratios are rounded half away from zero from the *exact* quotient. A plain
decimal division rounds once at its own result scale and would round a second
time at the report scale, so each ratio is computed in integers instead:

    N = numerator in cents * factor * 10^places,   D = denominator in cents
    R = sign(N) * ((2|N| + D) div 2D)               (integer division)
    ratio = R / 10^places

The result is a double that is the closest double to the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for all-time sums of a campaign at any realistic scale.
_CENTS = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_cents(c: Column) -> Column:
    """Value times 100 as an exact whole decimal (inputs carry at most 2 places)."""
    return (c.cast(_CENTS) * F.lit(100)).cast("decimal(32,0)")


# Below this magnitude a value with 2 decimal places, read as a double and times 100,
# rounds back to its exact number of cents (the error stays far below half a cent).
_EXACT_CENTS_BOUND = 10 ** 13
_LONG_HEADROOM = 2 ** 61


def _cents_as_long(value: Column) -> Column:
    """A double holding a value with at most 2 places, as its exact number of cents.

    Spark multiplies decimals and rounds doubles through BigDecimal, so the cents
    are floor(value * 100 + 0.5) in double arithmetic, which is exact below
    ``_EXACT_CENTS_BOUND``; callers guard the magnitude.
    """
    return F.floor(value * F.lit(100.0) + F.lit(0.5)).cast("long")


def _long_ratio(numerator: Column, denominator: Column, places: int, factor: int) -> Column:
    """The rounded ratio times 10^places in 64-bit arithmetic; NULL when a value is too large.

    The guards (on the double values, which stay on fast paths) keep 2|N| + D
    below 2^63, so no step can overflow.
    """
    k = factor * 10 ** places
    n_bound = float(min(_EXACT_CENTS_BOUND, _LONG_HEADROOM // (k * 100)))
    nd, dd = numerator.cast("double"), denominator.cast("double")
    fits = (F.abs(nd) < F.lit(n_bound)) & (F.abs(dd) < F.lit(float(_EXACT_CENTS_BOUND)))
    n = _cents_as_long(nd) * F.lit(k).cast("long")
    d = _cents_as_long(dd)
    magnitude = F.call_function("div", F.abs(n) * F.lit(2).cast("long") + d, d * F.lit(2).cast("long"))
    return F.when(fits, F.when(n < 0, -magnitude).otherwise(magnitude))


def _decimal_ratio(numerator: Column, denominator: Column, places: int, factor: int) -> Column:
    """The rounded ratio times 10^places in 38-digit decimals, for values too large for a long."""
    n = _in_cents(numerator) * F.lit(factor * 10 ** places).cast("decimal(12,0)")
    d = _in_cents(denominator)
    magnitude = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 2,
                  factor: int = 1, scale_after: int = 1) -> Column:
    """numerator / denominator * factor, rounded half away from zero; NULL if an input is NULL.

    The denominator must be positive; the caller decides what happens otherwise.
    ``scale_after`` multiplies the rounded value exactly (the retired silver rule
    rounds a fraction to 4 places and then shows it as a percentage).
    The 64-bit path covers every realistic value; ``coalesce`` evaluates the
    decimal path only for rows where it overflows. That path stands in a lambda:
    written out for each of a row's ratios, it makes the generated method too
    long for the JVM to compile, which slows every row down.
    """
    n, d = _col(numerator), _col(denominator)
    large = F.transform(F.array(F.struct(n.alias("n"), d.alias("d"))), lambda v: _decimal_ratio(v["n"], v["d"], places, factor))[0]
    scaled = F.coalesce(_long_ratio(n, d, places, factor).cast("double"), large.cast("double"))
    return scaled / F.lit(float(10 ** places) / scale_after)


def safe_divide(numerator: Column | str, denominator: Column | str, places: int = 2,
                factor: int = 1, default: Column | float | None = 0.0) -> Column:
    """Rounded ratio when the denominator is > 0, else ``default`` (0 unless given).

    A NULL numerator over a positive denominator gives NULL.
    """
    d = _col(denominator)
    fallback = default if isinstance(default, Column) else F.lit(default).cast("double")
    return F.when(d > 0, rounded_ratio(numerator, d, places, factor)).otherwise(fallback)


def cents_to_dollars(cents: Column | str, places: int = 2) -> Column:
    """Whole cents as a dollar amount, rounded half away from zero."""
    return F.round(_col(cents).cast("decimal(38,0)") / F.lit(100), places)


def campaign_kpis(impressions: Column | str, clicks: Column | str, conversions: Column | str,
                  cost: Column | str, revenue: Column | str,
                  cost_ratio_default: float | None = 0.0) -> dict[str, Column]:
    """The ten shared KPI columns over any five measure columns.

    ``cost_ratio_default`` is what ``cost_revenue_ratio_percent`` shows when there
    is no revenue: 0 per row, NULL in the day and campaign roll-ups.
    """
    imp, clk, conv, cst, rev = (_col(c) for c in (impressions, clicks, conversions, cost, revenue))
    return {
        "ctr_percent": safe_divide(clk, imp, 4, 100),
        "cvr_percent": safe_divide(conv, clk, 4, 100),
        "cpc_usd": safe_divide(cst, clk, 2),
        "cpm_usd": safe_divide(cst, imp, 2, 1000),
        "cpa_usd": safe_divide(cst, conv, 2),
        "profit_usd": rev - cst,
        "roi_percent": safe_divide(rev - cst, cst, 2, 100),
        "cost_revenue_ratio_percent": safe_divide(cst, rev, 2, 100, default=cost_ratio_default),
        "revenue_per_conversion_usd": safe_divide(rev, conv, 2),
        "revenue_per_click_usd": safe_divide(rev, clk, 2),
    }


def weighted_kpis(impressions: Column | str, clicks: Column | str, conversions: Column | str,
                  cost: Column | str, revenue: Column | str, prefix: str = "avg_") -> dict[str, Column]:
    """The five roll-up KPIs as ratios of sums, 2 places, 0 unless the denominator is > 0."""
    imp, clk, conv, cst, rev = (_col(c) for c in (impressions, clicks, conversions, cost, revenue))
    return {
        f"{prefix}ctr_percent": safe_divide(clk, imp, 2, 100),
        f"{prefix}cvr_percent": safe_divide(conv, clk, 2, 100),
        f"{prefix}cpc_usd": safe_divide(cst, clk, 2),
        f"{prefix}cpa_usd": safe_divide(cst, conv, 2),
    }


def row_flags(impressions: Column | str, clicks: Column | str, conversions: Column | str,
              cost: Column | str, revenue: Column | str) -> dict[str, Column]:
    """Validity and profit flags; never NULL."""
    imp, clk, conv, cst, rev = (_col(c) for c in (impressions, clicks, conversions, cost, revenue))
    return {
        "has_invalid_clicks": F.coalesce(clk > imp, F.lit(False)),
        "has_invalid_conversions": F.coalesce(conv > clk, F.lit(False)),
        "is_profitable": F.coalesce(rev > cst, F.lit(False)),
    }


def row_tier(cost: Column | str, revenue: Column | str) -> Column:
    """Return tier of one row from its unrounded ROI, without dividing.

    'Unknown' unless cost > 0; then ROI >= 100% is 'Excellent', >= 50% 'Good',
    >= 0 'Fair', else 'Poor' (a NULL revenue is 'Poor').
    """
    cst, rev = _col(cost), _col(revenue)
    # Sums instead of products: decimal addition stays on Spark's fast path.
    return (F.when(~F.coalesce(cst > 0, F.lit(False)), F.lit("Unknown"))
            .when(rev >= cst + cst, F.lit("Excellent"))
            .when(rev + rev >= cst + cst + cst, F.lit("Good"))
            .when(rev >= cst, F.lit("Fair"))
            .otherwise(F.lit("Poor")))


def roi_tier(roi_percent: Column | str) -> Column:
    """Tier from an already rounded ROI percentage; NULL is 'Unknown'."""
    roi = _col(roi_percent)
    return (F.when(roi >= 100, F.lit("Excellent"))
            .when(roi >= 50, F.lit("Good"))
            .when(roi >= 0, F.lit("Fair"))
            .when(roi < 0, F.lit("Poor"))
            .otherwise(F.lit("Unknown")))


def budget_tier(total_budget: Column | str) -> Column:
    """'Small' below 10,000, 'Medium' below 50,000, else 'Large'; NULL stays NULL."""
    b = _col(total_budget)
    return (F.when(b < 10000, F.lit("Small"))
            .when(b < 50000, F.lit("Medium"))
            .when(b.isNotNull(), F.lit("Large")))


def legacy_ratio(numerator: Column | str, denominator: Column | str, places: int,
                 scale_after: int = 1) -> Column:
    """The retired silver rule: 0 for a zero denominator, NULL for NULL, any other divides.

    The quotient is rounded to ``places`` first and multiplied by ``scale_after`` after.
    """
    n, d = _col(numerator), _col(denominator)
    flipped = F.when(d < 0, -n).otherwise(n)
    return (F.when(d.isNull(), F.lit(None).cast("double"))
            .when(d == 0, F.lit(0.0))
            .otherwise(rounded_ratio(flipped, F.abs(d), places, 1, scale_after)))
