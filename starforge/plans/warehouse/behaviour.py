"""How products and customers behave over time: margins at the cost of the day, baskets and retention.

Products are compared by their exact number and customers by their id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import ratio
from starforge.operators.joins import left_join_dimension
from starforge.plans.warehouse.build import built_warehouse
from starforge.plans.warehouse.reports import (FACT_DIMENSIONS, join_customers, metric_query,
                                               quantity_by_country)
from starforge.session import checkpoint_root
from starforge.sources import read_feed

# Orders with more products are compared in blocks of this size, each in a task of its own.
BASKET_BLOCK = 1000
# The fact's own columns, which the metric view offers as dimensions.
METRIC_VIEW_DIMENSIONS = tuple(name for name in FACT_DIMENSIONS if name != "order_year")


def sales_margin_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every silver sales line with the product version valid on its order date, and its margin.

    Of several valid versions the one that started last counts, then the largest id and cost.
    The versions of a product, a handful, travel as one row, so a line is never repeated
    and a hot product's lines stay where they are while the versions fit a broadcast.
    """
    starts, ends = F.col("prd_start_dt"), F.col("prd_end_dt")
    versions = (products.where(F.col("prd_key").isNotNull() & starts.isNotNull() & (ends.isNull() | (ends >= starts)))
                .groupBy("prd_key").agg(F.collect_set(F.struct("prd_start_dt", "prd_id", "prd_cost", "prd_end_dt"))
                                        .alias("versions")))
    day = F.col("sls_order_dt")
    valid = F.filter("versions", lambda v: (v["prd_start_dt"] <= day) & (
        v["prd_end_dt"].isNull() | (v["prd_end_dt"] >= day)))
    lines = left_join_dimension(sales, versions, "sls_prd_key", "prd_key", ["versions"]).withColumn(
        "version", F.array_max(valid))
    return lines.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        day.alias("order_date"), F.col("version.prd_id").alias("product_id"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("version.prd_cost").alias("cost"),
        (F.col("sls_sales") - F.col("sls_quantity") * F.col("version.prd_cost")).alias("margin"))


def products_bought_together(sales: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift.

    Repeated lines change nothing.  An order of more than ``block`` products is dealt over
    several tasks, each comparing all its products with some of them.
    """
    checkpoint_root(sales.sparkSession)
    baskets = (sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
               .select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
               .distinct().checkpoint(eager=True))
    large = baskets.groupBy("order").count().where(F.col("count") > block).select(
        "order", F.ceil(F.col("count") / block).alias("blocks"))
    dealt = baskets.join(large, "order", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    one = dealt.select("order", F.col("product").alias("product_a"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"))
    other = dealt.select("order", F.col("product").alias("product_b"),
                         F.pmod(F.xxhash64("product"), F.col("blocks")).alias("part"))
    pairs = (one.join(other, ["order", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = baskets.select("order").distinct().count()
    holding = baskets.groupBy("product").count()
    for side in "ab":
        pairs = left_join_dimension(pairs, holding.withColumnRenamed("count", f"orders_{side}"), f"product_{side}",
                                    "product", [f"orders_{side}"])
    together = F.col("orders_together").cast("double")
    return pairs.select(
        "product_a", "product_b", "orders_together", (together / F.col("orders_a")).alias("confidence_ab"),
        (together / F.col("orders_b")).alias("confidence_ba"),
        (together * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def customer_retention(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again each number of months later.

    Months in which nobody of a cohort bought have no row.
    """
    dated = fact.where(F.col("order_date").isNotNull()).select("customer_key", "order_date")
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    # One set of months for each customer, merged before the shuffle: no order travels by itself.
    active = (join_customers(dated, dim_customers, ["customer_id"]).groupBy("customer_id")
              .agg(F.collect_set(month).alias("months")).withColumn("first", F.array_min("months")))
    counted = (active.select("first", F.explode("months").alias("month"))
               .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
               .agg(F.count("*").alias("active_customers")))
    # A cohort has one row a month here.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return counted.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_size", "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"))


def sales_metric_view(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """The number of sales lines for every combination of values in any of the fact's columns."""
    unknown = [name for name in dimensions if name not in METRIC_VIEW_DIMENSIONS]
    if unknown:
        raise ValueError(f"not in the metric view: {', '.join(unknown)}")
    return metric_query(fact, list(dimensions), ["line_count"])


def quantity_by_country_natural_key(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Quantity by country with surrogate keys taken for customer ids, beside the right figure.

    Shows how far a report drifts that joins the fact to the wrong column.
    """
    wrong = quantity_by_country(fact, dim_customers, dim_key="customer_id")
    right = quantity_by_country(fact, dim_customers).select(F.col("country").alias("known"),
                                                           F.col("total_quantity").alias("key_quantity"))
    none = F.lit(0).cast("long")
    return (wrong.join(right, F.col("country").eqNullSafe(F.col("known")), "full_outer").select(
        F.coalesce("country", "known").alias("country"), "total_quantity", "key_quantity",
        (F.coalesce("total_quantity", none) - F.coalesce("key_quantity", none)).alias("drift"))
        .orderBy(F.col("total_quantity").desc_nulls_last()))


# ---------------------------------------------------------------- runnable jobs

def run_sales_margin_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin of every sales line at the cost valid on its order date."""
    store = built_warehouse(spark, source_dir)
    return sales_margin_at_order_date(store.read("silver", "silver_sales"), store.read("silver", "silver_products"))


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that are ordered together, and how much more often than chance."""
    return products_bought_together(read_feed(spark, source_dir, "crm_sales_details"))


def run_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers that buys again in later months."""
    store = built_warehouse(spark, source_dir)
    return customer_retention(store.read("gold", "gold_fact_sales"), store.read("gold", "dim_customers"))


def run_sales_metric_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines per combination of amount, quantity and price."""
    fact = built_warehouse(spark, source_dir).read("gold", "gold_fact_sales")
    return sales_metric_view(fact, ["sales_amount", "quantity", "price"])


def run_quantity_by_country_natural_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity per country by the wrong key, the right one, and the difference."""
    store = built_warehouse(spark, source_dir)
    return quantity_by_country_natural_key(store.read("gold", "gold_fact_sales"), store.read("gold", "dim_customers"))
