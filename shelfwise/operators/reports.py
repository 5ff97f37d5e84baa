"""Management report tables: headline KPIs, regional scorecard and the monthly KPI report.

Each report scans the lines of its period once with conditional aggregates
and reshapes the handful of resulting numbers with ``stack``, instead of
scanning once per KPI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import div_half_up, lit_date, money_millions, ratio, signed_pct, thousands
from shelfwise.session import materialize

MONEY = "decimal(22,2)"


def _between_years(lines: DataFrame, first: int, last: int) -> DataFrame:
    return lines.where((F.col("date") >= lit_date(f"{first}-01-01")) & (F.col("date") < lit_date(f"{last + 1}-01-01")))


def executive_kpis(lines: DataFrame, year: int = 2024) -> DataFrame:
    """Six KPIs for ``year`` with the prior year's value and percent change."""
    prior = year - 1
    keyed = _between_years(lines, prior, year).withColumn("yr", F.year("date"))
    per_cust = keyed.groupBy("yr", "customer_id").agg(
        F.sum("total_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"), F.count("total_revenue").alias("rev_n"))
    per_year = per_cust.groupBy("yr").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("lines").alias("lines"),
        F.count("customer_id").alias("customers"), F.sum("rev_n").alias("rev_n"))

    def pick(col: str, y: int):
        return F.max(F.when(F.col("yr") == y, F.col(col))).cast("double")

    one = per_year.agg(*[pick(c, y).alias(f"{c}_{tag}") for c in ("revenue", "profit", "lines", "customers", "rev_n")
                         for y, tag in ((year, "cur"), (prior, "pri"))])
    one = one.select("*", *[F.try_divide(F.col(f"profit_{t}"), F.col(f"revenue_{t}")) .alias(f"m_{t}")
                            for t in ("cur", "pri")],
                     *[F.try_divide(F.col(f"revenue_{t}"), F.col(f"rev_n_{t}")).alias(f"aov_{t}")
                       for t in ("cur", "pri")])
    one = one.select("*", *[(F.col(f"m_{t}") * F.lit(100.0)).alias(f"mp_{t}") for t in ("cur", "pri")])

    def change(cur: str, pri: str):
        return F.try_divide(F.col(cur) - F.col(pri), F.col(pri)) * F.lit(100.0)

    rows = [("Total Revenue", "revenue_cur", "revenue_pri", True),
            ("Gross Profit", "profit_cur", "profit_pri", True),
            ("GP Margin", "mp_cur", "mp_pri", False),
            ("Transactions", "lines_cur", "lines_pri", True),
            ("Active Customers", "customers_cur", None, False),
            ("Avg Order Value", "aov_cur", "aov_pri", True)]
    structs = [F.struct(F.lit(k).alias("kpi"), F.col(c).alias("value"),
                        (F.col(p) if p else F.lit(None).cast("double")).alias("prior_value"),
                        (change(c, p) if with_change else F.lit(None).cast("double")).alias("change_pct"))
               for k, c, p, with_change in rows]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def kpi_display(kpis: DataFrame, year: int = 2024) -> DataFrame:
    """Display text of the executive KPIs: $12.3M, 40.1%, 12,345, $175.20 and signed changes."""
    k, v, c, p = F.col("kpi"), F.col("value"), F.col("change_pct"), F.col("prior_value")

    def one_place(x):
        return F.round(x.cast("decimal(38,10)"), 1).cast("decimal(38,1)").cast("string")

    display = (F.when(k.isin("Total Revenue", "Gross Profit"), money_millions(v))
               .when(k == "GP Margin", F.concat(one_place(v), F.lit("%")))
               .when(k.isin("Transactions", "Active Customers"), thousands(v))
               .when(k == "Avg Order Value",
                     F.concat(F.lit("$"), F.round(v.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string"))))
    change = (F.when(k.isin("Total Revenue", "Gross Profit"), signed_pct(c))
              .when(k.isin("Transactions", "Avg Order Value"), F.concat(signed_pct(c), F.lit(" YoY")))
              .when(k == "GP Margin", F.concat(F.lit("vs "), one_place(p), F.lit("% PY")))
              .when(k == "Active Customers", F.lit(f"Unique FY{year % 100:02d}")))
    return kpis.select("kpi", display.alias("display"), change.alias("change"))


def top_category_by_region(year_lines: DataFrame) -> DataFrame:
    """Per region the non-NULL category with most revenue, first name on a tie."""
    g = (year_lines.where(F.col("category").isNotNull()).groupBy("region", "category")
         .agg(F.sum("total_revenue").alias("_r")))
    w = Window.partitionBy("region").orderBy(F.col("_r").desc(), "category")
    return g.withColumn("_n", F.row_number().over(w)).where("_n = 1").select("region", F.col("category")
                                                                            .alias("top_category"))


def regional_performance(lines: DataFrame, stores: DataFrame, products: DataFrame, year: int = 2024,
                         compat: bool = False) -> DataFrame:
    """Per-region scorecard of a year with growth, top category and store count, plus a TOTAL row.

    Regions without sales in both years, and a NULL region, drop out.  The
    TOTAL row sums the kept regions and recomputes margin, distinct
    customers and mean line value from their lines; with ``compat`` it adds
    the regional customer counts and averages the regional means, over lines
    with revenue, instead.  Regions then also need a line with a category.
    """
    s = stores.select("store_id", "region")
    cur = (_between_years(lines, year, year).join(s, "store_id")
           .join(products.select("product_id", "category"), "product_id"))
    # one pass over the year's lines: totals per (region, category, customer), materialised once,
    # feed the regional figures, the top category and the TOTAL row's distinct customers
    cell = materialize(cur.groupBy("region", "category", "customer_id")
                       .agg(F.sum("total_revenue").alias("_r"), F.sum("gross_profit").alias("_p"),
                            F.count(F.lit(1)).alias("_n"), F.count("total_revenue").alias("_v")))
    per_cust = cell.groupBy("region", "customer_id").agg(F.sum("_r").alias("_r"), F.sum("_p").alias("_p"),
                                                         F.sum("_n").alias("_n"), F.sum("_v").alias("_v"))
    reg = per_cust.groupBy("region").agg(F.sum("_r").cast(MONEY).alias("revenue"), F.sum("_p").cast(MONEY).alias("profit"),
                                         F.sum("_n").alias("txns"), F.count("customer_id").alias("customers"),
                                         F.sum("_v").alias("_valued"))
    prev = (_between_years(lines, year - 1, year - 1).join(s, "store_id").groupBy("region")
            .agg(F.sum("total_revenue").alias("_prev")))
    counts = stores.groupBy("region").agg(F.count(F.lit(1)).alias("store_count"))
    top = top_category_by_region(cell.withColumnRenamed("_r", "total_revenue"))
    kept = (reg.where(F.col("region").isNotNull()).join(prev, "region").join(top, "region", "left")
            .join(counts, "region", "left"))
    if compat:
        kept = kept.where("top_category is not null")
    regions = kept.select("region", "revenue", "profit", ratio("profit", "revenue").alias("margin"), "txns",
                          "customers", ratio("revenue", "txns").alias("aov"),
                          ratio(F.col("revenue") - F.col("_prev"), "_prev").alias("yoy"), "top_category",
                          F.col("store_count").cast("bigint").alias("store_count"))
    kept_regions = kept.select("region")
    if compat:
        total_customers = F.coalesce(regions.agg(F.sum("customers")).scalar(), F.lit(0))
        total_aov = kept.agg(F.avg(ratio("revenue", "_valued"))).scalar()
    else:
        total_customers = (per_cust.join(kept_regions, "region", "left_semi").where(F.col("customer_id").isNotNull())
                           .agg(F.count_distinct("customer_id"))).scalar()
        total_aov = None
    total = regions.agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("profit").cast(MONEY).alias("profit"),
                        F.sum("txns").alias("txns"), F.sum("store_count").cast("bigint").alias("store_count"))
    if compat:
        total = total.select(*[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in total.dtypes])
    total = total.select(F.lit("TOTAL").alias("region"), "revenue", "profit", ratio("profit", "revenue").alias("margin"),
                         "txns", total_customers.cast("bigint").alias("customers"),
                         (total_aov if total_aov is not None else ratio("revenue", "txns")).alias("aov"),
                         F.lit(None).cast("double").alias("yoy"), F.lit(None).cast("string").alias("top_category"),
                         "store_count")
    return regions.unionByName(total)


KPI_REPORT_SCHEMA = "kpi_name string, kpi_value decimal(22,2), kpi_unit string"


def monthly_kpi_report(lines: DataFrame, year: int = 2024, month: int = 12) -> DataFrame:
    """Six KPI rows for one month; a month without lines gives counts 0 and NULL values."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    m = lines.where((F.col("date") >= start) & (F.col("date") < F.add_months(start, 1)))
    per_cust = m.groupBy("customer_id").agg(F.sum("total_revenue").alias("_r"), F.sum("gross_profit").alias("_p"),
                                            F.count(F.lit(1)).alias("_n"), F.count("total_revenue").alias("_rn"))
    one = per_cust.agg(F.sum("_r").cast(MONEY).alias("rev"), F.sum("_p").cast(MONEY).alias("prof"),
                       F.count("customer_id").alias("cust"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
                       F.sum("_rn").alias("rn"))
    rows = [("Total Revenue", F.round("rev", 0), "$"),
            ("Total Gross Profit", F.round("prof", 0), "$"),
            ("GP Margin %", div_half_up("prof", "rev", 2, factor=100), "%"),
            ("Unique Customers", F.col("cust"), "count"),
            ("Total Transactions", F.col("n"), "count"),
            ("Avg Order Value", div_half_up("rev", "rn", 2, den_scale=0), "$")]
    structs = [F.struct(F.lit(name).alias("kpi_name"), value.cast(MONEY).alias("kpi_value"),
                        F.lit(unit).alias("kpi_unit")) for name, value, unit in rows]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


MONTHLY_KPI_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(report_year INT, report_month INT)
RETURNS TABLE (kpi_name STRING, kpi_value DECIMAL(22,2), kpi_unit STRING)
RETURN
  WITH m AS (
    SELECT * FROM {view}
    WHERE date >= make_date(report_year, report_month, 1)
      AND date < add_months(make_date(report_year, report_month, 1), 1)),
  c AS (
    SELECT customer_id, sum(total_revenue) AS r, sum(gross_profit) AS p, count(*) AS n,
           count(total_revenue) AS rn
    FROM m GROUP BY customer_id),
  t AS (
    SELECT CAST(sum(r) AS DECIMAL(22,2)) AS rev, CAST(sum(p) AS DECIMAL(22,2)) AS prof,
           count(customer_id) AS cust, coalesce(sum(n), 0) AS n, sum(rn) AS rn
    FROM c)
  SELECT kpi_name, CAST(kpi_value AS DECIMAL(22,2)) AS kpi_value, kpi_unit
  FROM t LATERAL VIEW stack(6,
    'Total Revenue', CAST(round(rev, 0) AS DECIMAL(22,2)), '$',
    'Total Gross Profit', CAST(round(prof, 0) AS DECIMAL(22,2)), '$',
    'GP Margin %', CAST(CASE WHEN rev <> 0 THEN CAST((CASE WHEN (prof < 0) <> (rev < 0) THEN -1 ELSE 1 END)
        * ((abs(prof) * 20000 + abs(rev)) div (2 * abs(rev))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)), '%',
    'Unique Customers', CAST(cust AS DECIMAL(22,2)), 'count',
    'Total Transactions', CAST(n AS DECIMAL(22,2)), 'count',
    'Avg Order Value', CAST(CASE WHEN rn > 0 THEN CAST((CASE WHEN rev < 0 THEN -1 ELSE 1 END)
        * ((abs(rev) * 200 + rn) div (2 * rn)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(22,2)), '$'
  ) s AS kpi_name, kpi_value, kpi_unit
"""


def register_monthly_kpi_function(spark: SparkSession, lines: DataFrame, name: str = "monthly_kpi",
                                  view: str = "sales_lines") -> str:
    """Registers ``name(year, month)`` as a SQL table function over ``lines`` (a temp view)."""
    lines.createOrReplaceTempView(view)
    spark.sql(MONTHLY_KPI_FUNCTION.format(name=name, view=view))
    return name


def kpi_narrative(lines: DataFrame, stores: DataFrame, customers: DataFrame, year: int = 2024,
                  as_of="2024-12-31") -> DataFrame:
    """One sentence per region: revenue of the year, growth on the prior year, High Risk customers.

    High Risk here is the recency band (no purchase for more than 180 days
    before ``as_of``), counted among customers with a customer row who
    bought in the region at any time.
    """
    s = stores.select("store_id", "region")
    # one pass over the lines: per (region, customer) last purchase and the two years' revenue
    cell = materialize(lines.join(s, "store_id").where(F.col("region").isNotNull())
                       .groupBy("region", "customer_id")
                       .agg(F.max("date").alias("_last"),
                            F.sum(F.when(F.year("date") == year, F.col("total_revenue"))).alias("_c"),
                            F.sum(F.when(F.year("date") == year - 1, F.col("total_revenue"))).alias("_p")))
    rev = cell.groupBy("region").agg(F.sum("_c").alias("_cur"), F.sum("_p").alias("_pri"))
    last = cell.groupBy("customer_id").agg(F.max("_last").alias("_last"))
    risky = (last.where(F.datediff(lit_date(as_of), "_last") > 180)
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    high = (cell.select("region", "customer_id").join(risky, "customer_id", "left_semi")
            .groupBy("region").agg(F.count(F.lit(1)).alias("_high")))
    j = rev.join(high, "region", "left")
    growth = F.try_divide(F.col("_cur") - F.col("_pri"), F.col("_pri")).cast("double") * F.lit(100.0)
    cur_m = F.round(F.coalesce("_cur", F.lit(0)).cast("decimal(38,2)") / F.lit(1_000_000), 1).cast("decimal(38,1)")
    sentence = (
        F.format_string(f"%s: revenue $%sM in {year}, %s on {year - 1}; %d High Risk customers.",
                        F.col("region"), cur_m.cast("string"),
                        F.coalesce(F.concat(F.when(growth >= 0, "+").otherwise(""),
                                            F.format_number(growth, 1), F.lit("%")), F.lit("no change data")),
                        F.coalesce("_high", F.lit(0)).cast("int")))
    return j.select("region", F.coalesce("_cur", F.lit(0)).cast(MONEY).alias("revenue"),
                    growth.alias("growth_pct"), F.coalesce("_high", F.lit(0)).cast("bigint").alias("high_risk_customers"),
                    sentence.alias("narrative"))
