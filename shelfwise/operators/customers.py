"""Customer analytics: 360 view, RFM scoring and segments, recency risk, churn-score reports.

Per-customer work starts by aggregating lines per customer_id.  Partial
(map-side) aggregation collapses a busy account -- the shared walk-in
account holds a large share of all lines -- before the shuffle, so the
customer-keyed stages see one row per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (WALK_IN_CUSTOMER, div_half_up, full_name, lit_date, pct, ratio,
                                         rfm_segment)
from shelfwise.operators.ranking import global_row_number, ntile_of
from shelfwise.operators.sampling import mark_per_group
from shelfwise.session import materialize

MONEY = "decimal(22,2)"
QUINTILES = (0.2, 0.4, 0.6, 0.8)

# Marketing playbook per RFM segment: action and priority.
SEGMENT_PLAYBOOK = {
    "Champions": ("Reward & retain — loyalty perks", "HIGH"),
    "Loyal Customers": ("Upsell premium products", "MED"),
    "Potential Loyalists": ("Convert with targeted offers", "MED"),
    "At Risk": ("Win-back email campaign NOW", "URGENT"),
    "Hibernating": ("Re-engagement offer or sunset", "LOW"),
}
DEFAULT_PLAY = ("Review", "LOW")


def latest_date(lines: DataFrame) -> Column:
    """The last line date, as a scalar subquery usable in any expression."""
    return lines.agg(F.max("date")).scalar()


def as_of_column(lines: DataFrame, as_of=None) -> Column:
    return lit_date(as_of) if as_of is not None else latest_date(lines)


def buyer_lines(lines: DataFrame) -> DataFrame:
    """Lines of identified buyers: no NULL customer and not the walk-in account."""
    return lines.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != WALK_IN_CUSTOMER))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer_id: last purchase date, line count and revenue."""
    return lines.groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"), F.count(F.lit(1)).alias("lines"),
        F.sum("total_revenue").alias("revenue"), F.count("total_revenue").alias("_rev_n"))


def rfm_base(lines: DataFrame, as_of=None, totals: DataFrame | None = None) -> DataFrame:
    """Per buyer: recency in days to ``as_of`` (default: last line date), frequency, monetary.

    ``totals`` may pass in ``customer_totals(lines)`` (over all lines, walk-in
    and NULL customer included) already materialised; the default ``as_of``
    is then read from it instead of from another pass over the lines.
    """
    if totals is None:
        ref = as_of_column(lines, as_of)
        t = customer_totals(buyer_lines(lines))
    else:
        ref = lit_date(as_of) if as_of is not None else totals.agg(F.max("last_purchase")).scalar()
        t = buyer_lines(totals)
    return t.select("customer_id", F.datediff(ref, "last_purchase").cast("int").alias("recency"),
                    F.col("lines").alias("frequency"), F.col("revenue").cast(MONEY).alias("monetary"))


def _floor_positions(n: int, probs) -> list[int]:
    return [int((n - 1) * p) for p in probs] if n > 0 else []


def kth_smallest_small_domain(df: DataFrame, value: str, ks: list[int]) -> list:
    """Values at 0-based sorted positions ``ks`` for a column with few distinct values (days).

    Counts per value, then a running count over that small histogram.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    cum = hist.withColumn("_cum", F.sum("_c").over(Window.orderBy(value)))
    row = cum.agg(*[F.min(F.when(F.col("_cum") > k, F.col(value))).alias(f"_k{i}")
                    for i, k in enumerate(ks)]).first()
    return [row[f"_k{i}"] for i in range(len(ks))]


def kth_smallest(df: DataFrame, value: str, key: str, ks: list[int]) -> list:
    """Values at 0-based sorted positions ``ks``, ordering by (value, key), distributed."""
    numbered = global_row_number(df.select(key, value), [value, key], "_i")
    row = numbered.agg(*[F.max(F.when(F.col("_i") == k, F.col(value))).alias(f"_k{i}")
                         for i, k in enumerate(ks)]).first()
    return [row[f"_k{i}"] for i in range(len(ks))]


def quantile_bin(value: Column, lows: list) -> Column:
    """1 + number of quantile edges strictly below ``value``.

    Each edge interpolates between the sorted values at positions floor and
    floor + 1 of (n - 1) p.  No data value lies strictly between those two,
    so ``edge < value`` exactly when ``value`` exceeds the lower one.
    """
    out = F.lit(1)
    for lo in lows:
        out = out + F.when(value > F.lit(lo), 1).otherwise(0)
    return F.when(value.isNotNull(), out)


def rfm_quantile_scores(rfm: DataFrame, probs=QUINTILES) -> DataFrame:
    """R, F, M scores 1..5 from quintile edges, RFM total and segment.

    Edges are the linearly interpolated percentiles at position (n - 1) p of
    recency, monetary and the rank by (frequency, customer_id); R is
    reversed.  Equal edges leave a bin empty.  ``rfm`` should be
    materialised (it is read several times).
    """
    sizes = rfm.agg(F.count(F.lit(1)).alias("n"), F.count("monetary").alias("valued")).first()
    ks = _floor_positions(sizes["n"], probs)
    r_lows = kth_smallest_small_domain(rfm, "recency", ks) if ks else []
    # a buyer whose lines all lack revenue has no monetary value: no bin, edges from the others
    valued = rfm.where(F.col("monetary").isNotNull())
    m_ks = _floor_positions(sizes["valued"], probs)
    m_lows = kth_smallest(valued, "monetary", "customer_id", m_ks) if m_ks else []
    numbered = global_row_number(rfm, ["frequency", "customer_id"], "_f_index")
    # F-rank = index + 1 and its edge's lower neighbour is rank k + 1: compare indexes directly
    f_bin = quantile_bin(F.col("_f_index"), ks)
    scored = numbered.select(
        "customer_id", "recency", "frequency", "monetary",
        (F.lit(6) - quantile_bin(F.col("recency"), r_lows)).cast("int").alias("R"),
        f_bin.cast("int").alias("F"),
        quantile_bin(F.col("monetary"), m_lows).cast("int").alias("M"))
    scored = scored.withColumn("RFM", (F.col("R") + F.col("F") + F.col("M")).cast("int"))
    return scored.withColumn("segment", rfm_segment("RFM"))


def rfm_scores(lines: DataFrame, as_of=None) -> DataFrame:
    """Quantile RFM scores of every buyer.

    One pass over the lines builds the per-customer totals, which are
    checkpointed; the default ``as_of``, the quintile edges and the scores
    all read that small table.
    """
    totals = materialize(customer_totals(lines))
    return rfm_quantile_scores(rfm_base(lines, as_of, totals))


def ntile_segment(r: Column, f: Column, m: Column, total: Column) -> Column:
    """Tile-method RFM segment; first matching rule wins."""
    fm = f + m
    return (F.when(total >= 13, "Champions").when(total >= 10, "Loyal Customers")
            .when(total >= 7, "Potential Loyalists").when((r >= 4) & (fm <= 4), "New Customers")
            .when((r <= 2) & (fm >= 8), "At Risk").otherwise("Hibernating"))


def rfm_ntile_segments(lines: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Five equal-count tiles per measure (ties by customer_id) and rule-based segments.

    Recency tiles order by recency descending, so the most recent buyers get
    the highest r_score.  Each tile comes from a distributed row number.
    """
    base = rfm_base(lines, as_of, materialize(customer_totals(lines)))
    n = F.lit(base.count())
    step1 = global_row_number(base, [F.col("recency").desc(), F.col("customer_id")], "_ri")
    step2 = global_row_number(step1, ["frequency", "customer_id"], "_fi")
    # a missing monetary value sorts last, as NULLs sort high in SQL
    step3 = global_row_number(step2, [F.col("monetary").asc_nulls_last(), F.col("customer_id")], "_mi")
    r, f, m = (ntile_of(F.col(c), n, 5) for c in ("_ri", "_fi", "_mi"))
    out = step3.select("customer_id", "recency", "frequency", "monetary",
                       r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    out = out.withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    out = out.withColumn("segment", ntile_segment(F.col("r_score"), F.col("f_score"), F.col("m_score"),
                                                  F.col("rfm_total")))
    return out.orderBy(F.col("rfm_total").desc(), "customer_id")


def customer_360(customers: DataFrame, lines: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Every customer with name, profile, last purchase, recency, frequency, spend and mean line value."""
    t = customer_totals(lines)
    c = customers.select("customer_id", "first_name", "last_name", "loyalty_tier", "age", "gender")
    j = c.join(t, "customer_id", "left")
    return j.select(
        "customer_id", full_name().alias("full_name"), "loyalty_tier", "age", "gender",
        F.col("last_purchase").alias("last_purchase_date"),
        F.datediff(lit_date(as_of), "last_purchase").cast("int").alias("recency_days"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("frequency"),
        F.col("revenue").cast(MONEY).alias("monetary_value"),
        div_half_up("revenue", "_rev_n", 2, den_scale=0).alias("avg_order_value"))


def churn_by_recency(customers: DataFrame, lines: DataFrame, as_of="2024-12-31", idle_days: int = 60) -> DataFrame:
    """Customers idle more than ``idle_days`` with lifetime lines and value, in recency risk bands."""
    t = customer_totals(lines)
    days = F.datediff(lit_date(as_of), "last_purchase").cast("int")
    idle = t.withColumn("days_inactive", days).where(F.col("days_inactive") > idle_days)
    c = customers.select("customer_id", "first_name", "last_name", "loyalty_tier")
    risk = (F.when(F.col("days_inactive") > 180, "High Risk").when(F.col("days_inactive") > 90, "Medium Risk")
            .otherwise("Active"))
    return (idle.join(c, "customer_id")
            .select("customer_id", full_name().alias("full_name"), "loyalty_tier",
                    "last_purchase", "days_inactive", F.col("lines").alias("lifetime_orders"),
                    F.col("revenue").cast(MONEY).alias("lifetime_value"), risk.alias("churn_risk"))
            .orderBy(F.col("days_inactive").desc(), "customer_id"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many buyers keep buying, per month of their first purchase and month since then.

    Each cohort has a row for every month up to the latest sale, also for those
    without a purchase.  Lines are reduced to one row per buyer and month first.
    """
    active = materialize(buyer_lines(lines).groupBy("customer_id", F.trunc("date", "month").alias("month"))
                         .agg(F.sum("total_revenue").alias("spent")))
    joined = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    # At most one row per pair of months from here on.
    cells = materialize(active.join(joined, "customer_id").groupBy("cohort_month", since)
                        .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue")))
    last = active.agg(F.max("month")).scalar()
    grid = cells.where("months_since = 0").select(
        "cohort_month", F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("months_since"))
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        ratio(F.coalesce("active_customers", F.lit(0)), "cohort_size").alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def campaign_lists(rfm: DataFrame, customers: DataFrame, control: float = 0.1, seed: int = 42) -> DataFrame:
    """Customers who agreed to e-mails, with their segment's offer, and whether they are held back from the mailing.

    Of each segment exactly the share ``control``, rounded down, is held back to
    measure the effect.  An address must hold more than white space.
    """
    reachable = customers.where("email_opt_in").where(F.col("email").rlike(r"\S")).select("customer_id", "email")
    members = materialize(rfm.select("customer_id", "segment").join(reachable, "customer_id"))
    drawn = mark_per_group(members, ["segment"], control, "customer_id", seed, "in_control")
    return segment_actions(drawn).select("customer_id", "email", "segment", "action", "priority", "in_control")


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, percent of all scored customers and mean monetary."""
    agg = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                     F.sum("monetary").alias("_m"), F.count("monetary").alias("_mn"))
    total = F.sum("customers").over(Window.partitionBy())
    return agg.select("segment", "customers", pct("customers", total).alias("pct_of_base"),
                      ratio("_m", "_mn").alias("avg_monetary"))


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """Per segment: summed lifetime revenue and its percent of the total."""
    agg = rfm.groupBy("segment").agg(F.sum("monetary").cast(MONEY).alias("revenue"))
    return agg.select("segment", "revenue",
                      pct("revenue", F.sum("revenue").over(Window.partitionBy())).alias("share_pct"))


def lifetime_value_histogram(rfm: DataFrame, bins: int = 10) -> DataFrame:
    """Customer count per equal-width band of monetary, empty bands included.

    Bands are found in whole cents, so a value on an edge belongs to the upper
    band.  Buyers without any recorded revenue count in the first band.
    """
    spark = rfm.sparkSession
    # One row per value and few columns: both passes read this.
    cents = materialize(rfm.select((F.col("monetary") * 100).cast("long").alias("cents")))
    low, high = cents.agg(F.min("cents"), F.max("cents")).first()
    lo, hi = (F.lit(None if x is None else x / 100).cast("double") for x in (low, high))
    width = (hi - lo) / F.lit(float(bins))
    span = (high or 0) - (low or 0)
    place = F.expr(f"(cents - {low}L) * {bins} div {span}L") if span else F.lit(0)
    band = F.least(F.coalesce(place, F.lit(0)) + 1, F.lit(bins)).cast("int")
    counts = cents.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customers"))
    bands = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("band"))
    return (bands.join(counts, "band", "left")
            .select("band", (lo + (F.col("band") - 1) * width).alias("lower"),
                    (lo + F.col("band") * width).alias("upper"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def approx_spend_quantiles(rfm: DataFrame, probs=QUINTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quintile edges of recency and monetary from mergeable sketches.

    ``percentile_approx`` builds a quantile sketch per partition and merges
    them, so no task holds all customers; the rank error is at most
    1 / accuracy of the row count.
    """
    probs = list(probs)
    q = rfm.agg(F.percentile_approx(F.col("recency").cast("double"), probs, accuracy).alias("r"),
                F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m"))
    p = F.array(*[F.lit(float(x)) for x in probs])
    return (q.select(F.arrays_zip(p.alias("p"), F.col("r").alias("r"), F.col("m").alias("m")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.r").alias("recency_q"), F.col("z.m").alias("monetary_q")))


def approx_monthly_unique_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: approximate distinct customers (HyperLogLog++) and exact line count."""
    return lines.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


# ---- reports that consume churn scores (customer_id, churn_probability, churn_risk_label) ----

def customer_intelligence(rfm: DataFrame, scores: DataFrame, customers: DataFrame) -> DataFrame:
    """RFM rows with churn probability (0 when unscored), label, name, tier and age."""
    s = scores.select("customer_id", "churn_probability", "churn_risk_label")
    c = customers.select("customer_id", "first_name", "last_name", "loyalty_tier", "age")
    j = rfm.join(s, "customer_id", "left").join(c, "customer_id", "left")
    return j.select("customer_id", "recency", "frequency", "monetary", "R", "F", "M", "RFM", "segment",
                    F.coalesce("churn_probability", F.lit(0.0)).alias("churn_probability"),
                    "churn_risk_label", full_name().alias("full_name"), "loyalty_tier", "age")


def segment_actions(df: DataFrame, playbook: dict | None = None) -> DataFrame:
    """Adds the marketing action and priority of each row's segment."""
    book = playbook or SEGMENT_PLAYBOOK
    actions = F.create_map(*[x for k, (a, _) in book.items() for x in (F.lit(k), F.lit(a))])
    prios = F.create_map(*[x for k, (_, p) in book.items() for x in (F.lit(k), F.lit(p))])
    return df.withColumn("action", F.coalesce(F.try_element_at(actions, F.col("segment")), F.lit(DEFAULT_PLAY[0]))) \
             .withColumn("priority", F.coalesce(F.try_element_at(prios, F.col("segment")), F.lit(DEFAULT_PLAY[1])))


def segment_summary(intel: DataFrame) -> DataFrame:
    """Per segment: size, mean monetary, recency and frequency, High Risk count, action, priority."""
    agg = intel.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        ratio(F.sum("monetary"), F.count("monetary")).alias("avg_monetary"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.count_if(F.col("churn_risk_label") == "High Risk").alias("high_risk"))
    return segment_actions(agg).orderBy(F.col("avg_monetary").desc(), "segment")


def top_at_risk_customers(intel: DataFrame, n: int = 20) -> DataFrame:
    """The n High Risk customers with the highest monetary value (ties by customer_id)."""
    return (intel.where(F.col("churn_risk_label") == "High Risk")
            .orderBy(F.col("monetary").desc(), "customer_id").limit(n)
            .select("customer_id", "full_name", "loyalty_tier", "age", "recency", "monetary", "frequency",
                    "churn_probability", "churn_risk_label", (F.col("churn_probability") > 0.7).alias("urgent")))


def scored_customers(rfm: DataFrame, scores: DataFrame, customers: DataFrame) -> DataFrame:
    """RFM buyers that have a customer row, with their score, label and tier."""
    return (rfm.select("customer_id")
            .join(customers.select("customer_id", "loyalty_tier"), "customer_id")
            .join(scores.select("customer_id", "churn_probability", "churn_risk_label"), "customer_id", "left"))


def churn_risk_distribution(scored: DataFrame) -> DataFrame:
    """Customers and percent of all scored customers per risk label; NULL labels left out."""
    agg = scored.groupBy("churn_risk_label").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return (agg.select("churn_risk_label", "customers", pct("customers", total).alias("pct"))
            .where(F.col("churn_risk_label").isNotNull()))


def avg_churn_probability(scored: DataFrame) -> DataFrame:
    """Customers and mean probability per loyalty tier and risk label."""
    return scored.groupBy("loyalty_tier", "churn_risk_label").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("avg_probability"))


def measure_high_risk_customers(scored: DataFrame) -> DataFrame:
    """High Risk customers and scored customers per loyalty tier, from one row per customer."""
    return scored.groupBy("loyalty_tier").agg(
        F.count_if((F.col("churn_risk_label") == "High Risk") & F.col("customer_id").isNotNull()).alias("high_risk_customers"),
        F.count("customer_id").alias("scored"))


def revenue_at_risk(lines: DataFrame, scored: DataFrame, as_of="2024-12-31", months: int = 12) -> DataFrame:
    """High Risk customers and their revenue in the months to ``as_of``, with its share.

    Lines of the window are reduced to one row per customer before they meet
    the scores.
    """
    end = lit_date(as_of)
    window_lines = lines.where((F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end))
    per_customer = window_lines.groupBy("customer_id").agg(F.sum("total_revenue").alias("rev"))
    high = scored.where(F.col("churn_risk_label") == "High Risk").select("customer_id", F.lit(True).alias("_hi"))
    sums = (per_customer.join(high, "customer_id", "left")
            .agg(F.sum(F.when(F.col("_hi"), F.col("rev"))).alias("revenue_12m"), F.sum("rev").alias("_all")))
    count_high = high.agg(F.count(F.lit(1))).scalar()
    return sums.select(count_high.alias("high_risk_customers"),
                       F.coalesce("revenue_12m", F.lit(0)).cast(MONEY).alias("revenue_12m"),
                       ratio(F.coalesce("revenue_12m", F.lit(0)), "_all").alias("share"))


def key_influencers(lines: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame,
                    segments: DataFrame | None = None) -> DataFrame:
    """Values of region, category, loyalty tier and RFM segment ranked by their lift of mean line revenue.

    Lines are reduced to (customer, region, category) totals before the
    customer-level joins, then to one row per factor combination before the
    unpivot, so the fact table is never multiplied by the factor count.  The
    totals also carry lines without a store or product row, which count for
    the RFM segments alone; ``segments`` may pass in other ones.
    """
    s = stores.select(F.col("store_id").alias("_store"), "region")
    p = products.select(F.col("product_id").alias("_product"), "category")
    by_customer = materialize(
        lines.join(s, F.col("store_id") == F.col("_store"), "left").join(p, F.col("product_id") == F.col("_product"), "left")
        .groupBy("customer_id", "region", "category",
                 (F.col("_store").isNotNull() & F.col("_product").isNotNull()).alias("known"))
        .agg(F.sum("total_revenue").alias("rev"), F.count("total_revenue").alias("n"), F.count(F.lit(1)).alias("lines"),
             F.max("date").alias("last_purchase")))
    if segments is None:
        totals = materialize(by_customer.groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"), F.sum("lines").alias("lines"), F.sum("rev").alias("revenue")))
        segments = rfm_quantile_scores(rfm_base(lines, totals=totals))
    combos = materialize(by_customer.where("known").join(customers.select("customer_id", "loyalty_tier"), "customer_id")
                         .join(segments.select("customer_id", "segment"), "customer_id", "left")
                         .groupBy("region", "category", "loyalty_tier", "segment")
                         .agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"), F.sum("lines").alias("lines")))
    long = combos.select("rev", "n", "lines", F.expr(
        "stack(4, 'region', region, 'category', category, 'loyalty_tier', loyalty_tier, 'segment', segment)"
        " as (factor, value)")).where(F.col("value").isNotNull())
    per_value = long.groupBy("factor", "value").agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"),
                                                    F.sum("lines").alias("lines"))
    overall = combos.agg(F.sum("rev").alias("rev"), F.sum("n").alias("n")).first()
    all_rev, all_n = F.lit(overall["rev"]), F.lit(overall["n"])
    mean_with = ratio("rev", "n")
    # a value whose lines all lack revenue takes nothing from the others
    mean_without = ratio(all_rev - F.coalesce("rev", F.lit(0)), all_n - F.col("n"))
    out = per_value.select("factor", "value", F.col("lines").cast("bigint").alias("lines"),
                           mean_with.alias("mean_with"), mean_without.alias("mean_without"))
    out = out.withColumn("effect", F.col("mean_with") - F.col("mean_without"))
    # one row per factor value: a small result, ranked in one window
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("effect").desc_nulls_last())).cast("int"))
