"""Column helpers shared by the operators.

Everything here returns a native Spark ``Column`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels of the quantile RFM method, highest score band first.
RFM_SEGMENTS = ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Hibernating")

# Churn risk labels, lowest risk first.
RISK_LABELS = ("Low Risk", "Medium Risk", "High Risk")

# Stored stock status labels.
STOCK_STATUSES = ("In Stock", "Low Stock", "Out of Stock")

# Review sentiment labels.
SENTIMENTS = ("Positive", "Neutral", "Negative")

# Loyalty tier to model score; anything else (other spellings, NULL) scores 1.
TIER_SCORES = {"Gold": 4, "Silver": 3, "Bronze": 2}

# The shared anonymous till account.
WALK_IN_CUSTOMER = "C000000000"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(value) -> Column:
    """A DATE literal from an ISO string or a ``datetime.date``."""
    return F.lit(str(value)).cast("date")


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First and last name joined by one space, NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` as a double; NULL when the divisor is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)


def div_half_up(num: str | Column, den: str | Column, scale: int, factor: int = 1,
                num_scale: int = 2, den_scale: int = 2, precision: int = 22) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are exact numbers (decimals or integers) with at most
    ``num_scale`` and ``den_scale`` decimal places.  Both are scaled to whole
    numbers and divided with integral division, so the result never passes
    through a binary float or an intermediate rounding step.  A zero or NULL
    divisor gives NULL.
    """
    n = F.abs(col(num)).cast("decimal(38,0)") if num_scale == 0 else F.abs(col(num))
    d = F.abs(col(den))
    n_int = (n * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    d_int = F.when(d != 0, (d * F.lit(10 ** den_scale)).cast("decimal(38,0)"))
    # value = n_int / 10**num_scale * factor / (d_int / 10**den_scale); shift by 10**scale
    shift = factor * 10 ** scale
    exp = den_scale - num_scale
    if exp >= 0:
        top = n_int * F.lit(shift * 10 ** exp)
        bottom = d_int
    else:
        top = n_int * F.lit(shift)
        bottom = d_int * F.lit(10 ** (-exp))
    q = F.call_function("div", top * 2 + bottom, bottom * 2)
    negative = (col(num) < 0) != (col(den) < 0)
    signed = F.when(negative, -q).otherwise(q).cast("decimal(38,0)")
    step = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    return (signed * step).cast(f"decimal({precision},{scale})")


def safe_ratio(num: str | Column, den: str | Column, places: int | None = None, default=None,
               factor: int = 1, num_scale: int = 2, den_scale: int = 2) -> Column:
    """Guarded division: NULL (or ``default``) for a zero or NULL divisor.

    Without ``places`` the result is a double; with ``places`` it is the
    exact decimal quotient rounded half away from zero.
    """
    if places is None:
        value = ratio(col(num) * F.lit(factor), den) if factor != 1 else ratio(num, den)
    else:
        value = div_half_up(num, den, places, factor=factor, num_scale=num_scale, den_scale=den_scale)
    return value if default is None else F.coalesce(value, F.lit(default))


def date_arithmetic(date: str | Column = "date", as_of=None) -> dict[str, Column]:
    """Day counts and shifts: days to ``as_of``, next and previous day, month and year shifts, month end."""
    d = col(date)
    out = {
        "next_day": F.date_add(d, 1),
        "previous_day": F.date_sub(d, 1),
        "month_before": F.add_months(d, -1),
        "year_before": F.add_months(d, -12),
        "month_end": F.last_day(d),
    }
    if as_of is not None:
        out["days_to_as_of"] = F.datediff(lit_date(as_of), d)
    return out


def round_half_up(value: str | Column, scale: int, precision: int = 22) -> Column:
    """Round an exact decimal half away from zero (Spark's decimal rounding)."""
    return F.round(col(value), scale).cast(f"decimal({precision},{scale})")


def month_start(date: str | Column = "date") -> Column:
    return F.trunc(col(date), "month")


def date_parts(date: str | Column = "date") -> dict[str, Column]:
    """Calendar parts of a date, by name.

    ``dow_sun0`` numbers Sunday 0 .. Saturday 6; ``dow_mon0`` Monday 0 .. Sunday 6.
    ``iso_year`` and ``iso_week`` follow ISO-8601 week numbering.
    """
    d = col(date)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), d),
        "iso_week": F.weekofyear(d),
        "dow_sun0": F.dayofweek(d) - 1,
        "dow_mon0": F.weekday(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
        "month_start": F.trunc(d, "month"),
    }


def date_labels(date: str | Column = "date") -> dict[str, Column]:
    """English labels of a date: full and short month, day name, ISO text, 'Jan 2024'."""
    d = col(date)
    return {
        "month_name": F.date_format(d, "MMMM"),
        "month_short": F.date_format(d, "MMM"),
        "day_name": F.date_format(d, "EEEE"),
        "iso_date": F.date_format(d, "yyyy-MM-dd"),
        "month_label": F.date_format(d, "MMM yyyy"),
    }


def month_name(year: str | Column, month: str | Column) -> Column:
    """Full English month name of a (year, month) pair, unpadded."""
    return F.date_format(F.make_date(col(year), col(month), F.lit(1)), "MMMM")


def tier_score(tier: str | Column = "loyalty_tier") -> Column:
    """Loyalty tier as a model feature: exact Gold 4, Silver 3, Bronze 2, else 1."""
    expr = F.lit(1)
    for name, score in TIER_SCORES.items():
        expr = F.when(col(tier) == name, F.lit(score)).otherwise(expr)
    return expr.cast("int")


def encode_values(value: str | Column, mapping: dict | None = None, default=0) -> Column:
    """Dictionary lookup (exact keys) with a default for unknown or NULL values.

    Without a mapping the value is cast leniently to a number (text that is
    not a number becomes the default).
    """
    c = col(value)
    if mapping:
        m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
        return F.coalesce(F.try_element_at(m, c), F.lit(default))
    return F.coalesce(c.try_cast("double"), F.lit(default))


def flag(value: str | Column) -> Column:
    """Boolean to integer: true 1, false or NULL 0."""
    return F.when(col(value), 1).otherwise(0).cast("int")


def rfm_segment(total: str | Column = "RFM") -> Column:
    """Quantile-RFM segment from the R+F+M total; a missing total falls to Hibernating."""
    t = col(total)
    return (F.when(t >= 13, "Champions").when(t >= 10, "Loyal Customers")
            .when(t >= 7, "Potential Loyalists").when(t >= 5, "At Risk")
            .otherwise("Hibernating"))


def churn_risk_band(p: str | Column = "churn_probability", compat: bool = False) -> Column:
    """Probability to risk label: [0, 0.3] Low, (0.3, 0.6] Medium, above High.

    With ``compat`` a probability of exactly 0 (or below) gets no label, as
    right-closed bins starting at 0 would give.
    """
    c = col(p)
    low = (c > 0) & (c <= 0.3) if compat else c <= 0.3
    return F.when(low, "Low Risk").when((c > 0.3) & (c <= 0.6), "Medium Risk").when(c > 0.6, "High Risk")


def money_millions(value: str | Column) -> Column:
    """'$12.3M' from a money amount, half up; NULL stays NULL."""
    millions = col(value).cast("decimal(20,2)") * F.lit(Decimal("0.000001"))
    return F.concat(F.lit("$"), F.round(millions, 1).cast("decimal(38,1)").cast("string"), F.lit("M"))


def signed_pct(value: str | Column, places: int = 1) -> Column:
    """'+4.1%' / '-0.3%' from a percent value, half up; NULL stays NULL."""
    v = F.round(col(value).cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")
    text = v.cast("string")
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), text, F.lit("%"))


def thousands(value: str | Column) -> Column:
    """Whole number with ',' every three digits."""
    return F.format_number(F.round(col(value).cast("decimal(38,6)"), 0), 0)


def format_kpi(value: str | Column, style: str) -> Column:
    """Display text of a KPI value: 'millions', 'thousands', 'pct', 'signed_pct' or 'currency'."""
    v = col(value)
    if style == "millions":
        return money_millions(v)
    if style == "thousands":
        return thousands(v)
    if style == "pct":
        return F.concat(F.round(v.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string"), F.lit("%"))
    if style == "signed_pct":
        return signed_pct(v)
    if style == "currency":
        return F.concat(F.lit("$"), F.format_number(F.round(v.cast("decimal(38,10)"), 2), 2))
    raise ValueError(f"unknown style {style!r}")
