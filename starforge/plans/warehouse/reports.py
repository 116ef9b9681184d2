"""Reports over the sales star schema.

Each report takes the gold tables (and, for a few, silver or raw ones) as
DataFrames.  Aggregations combine partially on the map side before the
shuffle, so a hot product or customer never concentrates in one task;
dimension joins broadcast only a dimension whose row count was checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import band_values, ratio
from starforge.operators.joins import inner_join_dimension
from starforge.operators.windows import trailing_window
from starforge.plans.warehouse.build import built_warehouse
from starforge.sources import read_feed


# ---------------------------------------------------------------- dashboard datasets

def sales_kpis(fact: DataFrame) -> DataFrame:
    """Headline counters: distinct orders, total sales and total quantity (orphans included)."""
    return fact.agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_qty"))


def top_products(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest sales; products sharing a name merge."""
    joined = inner_join_dimension(fact.select("product_key", "sales_amount"),
                                  dim_products.select("product_key", "product_name"),
                                  "product_key")
    totals = joined.groupBy("product_name").agg(F.sum("sales_amount").alias("total_sales"))
    return totals.orderBy(F.col("total_sales").desc_nulls_last(),
                          F.col("product_name").asc_nulls_first()).limit(k)


def join_customers(fact: DataFrame, dim_customers: DataFrame, columns: list[str],
                   fact_key: str = "customer_key", dim_key: str = "customer_key") -> DataFrame:
    """Inner join of facts to customer ``columns`` (orphan facts drop out)."""
    dim = dim_customers.select(F.col(dim_key).alias("__ck"), *columns)
    return inner_join_dimension(fact, dim, fact[fact_key] == dim["__ck"]).drop("__ck")


def sales_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per country as stored: distinct buyers, quantity, sales and number of order lines."""
    joined = join_customers(fact.select("customer_key", "order_number", "quantity",
                                         "sales_amount"),
                             dim_customers, ["customer_id", "country"])
    return joined.groupBy("country").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        F.count("order_number").alias("number_of_orders"))


def quantity_by_country(fact: DataFrame, dim_customers: DataFrame,
                        dim_key: str = "customer_key") -> DataFrame:
    """Total quantity per country, largest first.

    The fact's surrogate key joins the dimension's ``dim_key``; pass
    ``dim_key="customer_id"`` to reproduce the dashboard's original join of a
    surrogate key to the natural id.
    """
    joined = join_customers(fact.select("customer_key", "quantity"), dim_customers,
                             ["country"], dim_key=dim_key)
    return (joined.groupBy("country").agg(F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy(F.col("total_quantity").desc_nulls_last()))


def customer_tiers(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Buying customers with their total quantity and tier; a NULL total has no tier.

    Tiers: above 40 is Tier-1, 20 to 40 inclusive is Tier-2, below 20 is Tier-3.
    """
    joined = join_customers(fact.select("customer_key", "quantity"), dim_customers,
                             ["customer_number"])
    totals = joined.groupBy("customer_number").agg(F.sum("quantity").cast("long").alias("total_qty"))
    q = F.col("total_qty")
    tier = band_values(q, [(q > 40, "Tier-1"), (q >= 20, "Tier-2"), (q < 20, "Tier-3")])
    return totals.withColumn("cust_tier", tier)


def yearly_quantity(fact: DataFrame) -> DataFrame:
    """Quantity per calendar year of the order date; lines without a date are skipped."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(F.sum("quantity").cast("long").alias("total_quantity")))


# The metric view of the fact: named dimensions and measures, built on demand.
FACT_DIMENSIONS = {
    "order_number": lambda: F.col("order_number"),
    "product_key": lambda: F.col("product_key"),
    "customer_key": lambda: F.col("customer_key"),
    "order_date": lambda: F.col("order_date"),
    "shipping_date": lambda: F.col("shipping_date"),
    "due_date": lambda: F.col("due_date"),
    "sales_amount": lambda: F.col("sales_amount"),
    "quantity": lambda: F.col("quantity"),
    "price": lambda: F.col("price"),
    "order_year": lambda: F.year("order_date"),
}
FACT_MEASURES = {
    "line_count": lambda: F.count(F.lit(1)),
    "total_sales": lambda: F.sum("sales_amount"),
    "total_quantity": lambda: F.sum("quantity").cast("long"),
}


def metric_query(fact: DataFrame, dimensions: list[str], measures: list[str]) -> DataFrame:
    """Evaluate named measures of the fact's metric view over chosen named dimensions."""
    return fact.groupBy(*[FACT_DIMENSIONS[d]().alias(d) for d in dimensions]).agg(
        *[FACT_MEASURES[m]().alias(m) for m in measures])


def sales_metric_by_day(fact: DataFrame) -> DataFrame:
    """Lines, sales and quantity per order date (NULL dates form one group)."""
    return metric_query(fact, ["order_date"], ["line_count", "total_sales", "total_quantity"])


# ---------------------------------------------------------------- trend and mix reports

def monthly_sales_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, lines, quantity and sales per month and customer country."""
    joined = join_customers(fact.where(F.col("order_date").isNotNull())
                             .select("customer_key", "order_date", "order_number", "quantity",
                                     "sales_amount"),
                             dim_customers, ["country"])
    return joined.groupBy(F.trunc("order_date", "month").alias("order_month"), "country").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"))


def customer_lifetime_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """First and last order, orders, lines, quantity and sales per customer id."""
    joined = join_customers(fact.where(F.col("customer_key").isNotNull())
                             .select("customer_key", "order_date", "order_number", "quantity",
                                     "sales_amount"),
                             dim_customers, ["customer_id"])
    return joined.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"))


def shipping_lead_times(silver_sales: DataFrame) -> DataFrame:
    """Per order year: lines, average and longest lead days, late and early shipments."""
    lines = silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    lead = F.datediff("sls_ship_dt", "sls_order_dt")
    return lines.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(lead).alias("avg_lead_days"),
        F.max(lead).cast("int").alias("max_lead_days"),
        F.count(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1)).alias("late_lines"),
        F.count(F.when(F.col("sls_ship_dt") < F.col("sls_order_dt"), 1)).alias("early_ship_lines"))


def category_sales_by_line(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines, quantity, sales and distinct products per category, subcategory and line."""
    joined = inner_join_dimension(
        fact.select("product_key", "quantity", "sales_amount"),
        dim_products.select("product_key", "category", "subcategory", "product_line"),
        "product_key")
    return joined.groupBy("category", "subcategory", "product_line").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("product_key").alias("distinct_products"))


def product_margin_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, cost at the current product cost, margin and margin percent per category."""
    joined = inner_join_dimension(
        fact.select("product_key", "quantity", "sales_amount"),
        dim_products.select("product_key", "category", "cost"), "product_key")
    kept = joined.where(F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
                        & F.col("cost").isNotNull())
    totals = kept.groupBy("category").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum(F.col("quantity") * F.col("cost")).alias("total_cost"))
    margin = F.col("total_sales") - F.col("total_cost")
    return totals.select("category", "total_sales", "total_cost", margin.alias("margin"),
                         ratio(margin, F.col("total_sales"), 100.0).alias("margin_pct"))


def completed_years(birth: F.Column, on) -> F.Column:
    """Whole years completed between ``birth`` and the date ``on``."""
    on = F.lit(on)
    had_birthday = ((F.month(on) > F.month(birth))
                    | ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) >= F.dayofmonth(birth))))
    return F.year(on) - F.year(birth) - F.when(had_birthday, 0).otherwise(1)


def customer_demographic_mix(dim_customers: DataFrame, as_of) -> DataFrame:
    """Customers per age band and resolved gender, counting each customer id once."""
    first_rows = (dim_customers.groupBy("customer_id")
                  .agg(F.min_by(F.struct("birthdate", "gender"), F.col("customer_key")).alias("r"))
                  .select("customer_id", "r.birthdate", "r.gender"))
    age = completed_years(F.col("birthdate"), as_of)
    band = (F.when(F.col("birthdate").isNull(), "unknown")
            .when(age < 25, "under 25").when(age < 35, "25-34").when(age < 45, "35-44")
            .when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))
    return (first_rows.groupBy(band.alias("age_band"), "gender")
            .agg(F.count(F.lit(1)).alias("customers")))


def sales_yoy_growth_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Yearly sales per country with the previous year's sales and the growth rate."""
    joined = join_customers(fact.where(F.col("order_date").isNotNull())
                             .select("customer_key", "order_date", "sales_amount"),
                             dim_customers, ["country"])
    yearly = joined.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("total_sales"))
    prev = yearly.select(F.col("country").alias("__pc"),
                         (F.col("order_year") + 1).alias("__py"),
                         F.col("total_sales").alias("prev_year_sales"))
    out = yearly.join(prev, yearly["country"].eqNullSafe(prev["__pc"])
                      & (yearly["order_year"] == prev["__py"]), "left")
    growth = ratio(F.col("total_sales") - F.col("prev_year_sales"), F.col("prev_year_sales"), 100.0)
    return out.select("country", "order_year", "total_sales", "prev_year_sales",
                      growth.alias("growth_pct"))


def daily_sales_anomalies(daily: DataFrame, lookback_days: int = 28, min_days: int = 20,
                          threshold: float = 3.0) -> DataFrame:
    """Days whose sales lie more than ``threshold`` standard deviations from the trailing window.

    ``daily`` has ``order_date`` and ``total_sales``; the window is the
    ``lookback_days`` days before each day that have a row.
    """
    days = daily.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    stats = trailing_window(days, "order_date", "total_sales", lookback_days, include_current=False,
                            aggregates={"trailing_mean": F.avg, "trailing_std": F.stddev_pop,
                                        "__days": F.count})
    z = (F.col("total_sales") - F.col("trailing_mean")) / F.col("trailing_std")
    return (stats.where((F.col("__days") >= min_days) & (F.col("trailing_std") > 0)
                        & (F.abs(F.col("total_sales") - F.col("trailing_mean"))
                           > threshold * F.col("trailing_std")))
            .select("order_date", "total_sales", "trailing_mean", "trailing_std",
                    z.alias("z_score")))


# ---------------------------------------------------------------- approximate counters

def approx_sales_kpis(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Counters with a HyperLogLog++ distinct order count; sums stay exact."""
    return fact.agg(
        F.approx_count_distinct("order_number", rsd).alias("approx_total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_qty"))


def approx_distinct_customers_by_country(fact: DataFrame, dim_customers: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers and exact order lines per country."""
    joined = join_customers(fact.select("customer_key", "order_number"), dim_customers,
                             ["customer_id", "country"])
    return joined.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.count("order_number").alias("number_of_orders"))


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers on at least ``min_share`` of all sales lines, with their line counts.

    Counting per product combines map-side, so the result is exact at any
    scale; only products at or above the share threshold are kept.
    """
    total_lines = sales.count()
    counts = (sales.where(F.col("sls_prd_key").isNotNull())
              .groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("line_count")))
    return counts.where(F.col("line_count") >= F.lit(min_share * total_lines))


# ---------------------------------------------------------------- runnable jobs

def _gold(spark: SparkSession, source_dir: str):
    store = built_warehouse(spark, source_dir)
    return store.read("gold", "gold_fact_sales"), store


def run_sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, total sales, total quantity."""
    fact, _ = _gold(spark, source_dir)
    return sales_kpis(fact)


def run_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten product names with the highest sales."""
    fact, store = _gold(spark, source_dir)
    return top_products(fact, store.read("gold", "dim_products"))


def run_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers, quantity, sales and order lines per country."""
    fact, store = _gold(spark, source_dir)
    return sales_by_country(fact, store.read("gold", "dim_customers"))


def run_quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity per country, largest first."""
    fact, store = _gold(spark, source_dir)
    return quantity_by_country(fact, store.read("gold", "dim_customers"))


def run_customer_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with total quantity and tier (above 40, 20 to 40, below 20)."""
    fact, store = _gold(spark, source_dir)
    return customer_tiers(fact, store.read("gold", "dim_customers"))


def run_yearly_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity per order year."""
    fact, _ = _gold(spark, source_dir)
    return yearly_quantity(fact)


def run_sales_metric_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales and quantity per order date."""
    fact, _ = _gold(spark, source_dir)
    return sales_metric_by_day(fact)


def run_monthly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, quantity and sales per month and country."""
    fact, store = _gold(spark, source_dir)
    return monthly_sales_by_country(fact, store.read("gold", "dim_customers"))


def run_customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First/last order, orders, lines, quantity, sales per customer."""
    fact, store = _gold(spark, source_dir)
    return customer_lifetime_summary(fact, store.read("gold", "dim_customers"))


def run_shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, average and longest lead days, late and early shipments per year."""
    return shipping_lead_times(built_warehouse(spark, source_dir).read("silver", "silver_sales"))


def run_category_sales_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity, sales, distinct products per category, subcategory, line."""
    fact, store = _gold(spark, source_dir)
    return category_sales_by_line(fact, store.read("gold", "dim_products"))


def run_product_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost at current product cost, margin and margin percent."""
    fact, store = _gold(spark, source_dir)
    return product_margin_by_category(fact, store.read("gold", "dim_products"))


def run_customer_demographic_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per age band and resolved gender."""
    from starforge.plans.warehouse.build import DEFAULT_RUN_TIME
    dim_customers = built_warehouse(spark, source_dir).read("gold", "dim_customers")
    return customer_demographic_mix(dim_customers, DEFAULT_RUN_TIME.date())


def run_sales_yoy_growth_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per country with the previous year and growth."""
    fact, store = _gold(spark, source_dir)
    return sales_yoy_growth_by_country(fact, store.read("gold", "dim_customers"))


def run_daily_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days more than three standard deviations from the trailing 28 days."""
    fact, _ = _gold(spark, source_dir)
    return daily_sales_anomalies(sales_metric_by_day(fact))


def run_approx_sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counters with a HyperLogLog distinct order count."""
    fact, _ = _gold(spark, source_dir)
    return approx_sales_kpis(fact)


def run_approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate buyers and exact order lines per country."""
    fact, store = _gold(spark, source_dir)
    return approx_distinct_customers_by_country(fact, store.read("gold", "dim_customers"))


def run_approx_top_products_by_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers on at least 1% of sales lines."""
    return heavy_hitter_products(read_feed(spark, source_dir, "crm_sales_details"))
