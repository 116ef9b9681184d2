"""Reports and checks over the incremental order tables.

They read the published bronze, silver, fact and type-2 dimension tables of
an ``OrderWarehouse``.  Product dimensions hold one row per product version,
so they are broadcast only after a row-count check; facts and silver rows are
aggregated with map-side combines.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import round_half_up, utc_date
from starforge.operators.dedup import latest_per_key
from starforge.operators.joins import inner_join_dimension
from starforge.operators.ordering import total_order
from starforge.operators.quality import check_duplicates, compare_totals, key_profile
from starforge.operators.scd2 import OPEN_END
from starforge.operators.windows import trailing_window
from starforge.plans.orders.catchup import catch_up_load
from starforge.plans.orders.load import (DIM_COLUMNS, FACT_COLUMNS, OrderWarehouse,
                                         landing_month, report_frame, run_incremental_load)
from starforge.session import new_run_folder
from starforge.sources import TableStore, read_csv_inferred, read_feed, sanitize_column_names
from starforge.sources.derived import DerivedTables

log = logging.getLogger("starforge")


# ---------------------------------------------------------------- dimension views

def current_product_snapshot(dim: DataFrame) -> DataFrame:
    """The current version of every product."""
    return (dim.where(F.col("is_current") == "Y")
            .select("Product_SK", "ProductId", "Category", "SubCategory", "start_date"))


def product_version_history(dim: DataFrame) -> DataFrame:
    """All versions of products that changed at least once, numbered by surrogate key."""
    keyed = dim.where(F.col("ProductId").isNotNull())
    per_product = Window.partitionBy("ProductId")
    ordered = per_product.orderBy("Product_SK")
    return (keyed.withColumn("__versions", F.count(F.lit(1)).over(per_product))
            .where(F.col("__versions") >= 2)
            .select(*DIM_COLUMNS, F.row_number().over(ordered).alias("version_no")))


def facts_for_product_key(fact: DataFrame, key_text: str) -> DataFrame:
    """Fact rows bound to the surrogate key given as text (spaces ignored; non-numbers match nothing)."""
    return fact.where(F.col("Product_SK") == F.trim(F.lit(key_text)).try_cast("bigint"))


def trace_products(dim: DataFrame, product_ids: list[str]) -> DataFrame:
    """Every version of the listed products, oldest first, to trace their history."""
    return dim.where(F.col("ProductId").isin(product_ids)).orderBy("Product_SK")


def product_versions_by_attribute(dim: DataFrame, category: str, subcategory: str) -> DataFrame:
    """Every version, current or expired, with the given category or the given subcategory."""
    return dim.where((F.col("Category") == category) | (F.col("SubCategory") == subcategory))


def latest_dimension_rows(dim: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently inserted versions, newest first."""
    return dim.orderBy(F.col("Product_SK").desc()).limit(n)


def dimension_as_of(dim: DataFrame, day: date) -> DataFrame:
    """Each product's version valid on ``day`` (validity is half-open: start <= day < end)."""
    return (dim.where((F.col("start_date") <= F.lit(day)) & (F.lit(day) < F.col("end_date")))
            .select("Product_SK", "ProductId", "Category", "SubCategory"))


def dimension_version_changes(dim: DataFrame) -> DataFrame:
    """Per batch month: product versions the type-2 dimension inserted and expired.

    A version is inserted on its batch's clock date (``start_date``) and
    expired on the clock date of the batch that replaced it (``end_date``),
    so both fall in the batch's landing month.
    """
    inserted = (dim.groupBy(F.trunc("start_date", "month").alias("batch_month"))
                .agg(F.count(F.lit(1)).alias("versions_inserted"),
                     F.count_distinct("ProductId").alias("products_inserted")))
    expired = (dim.where(F.col("is_current") == "N")
               .groupBy(F.trunc("end_date", "month").alias("batch_month"))
               .agg(F.count(F.lit(1)).alias("versions_expired")))
    joined = inserted.join(expired, "batch_month", "full_outer")
    return joined.select("batch_month",
                         F.coalesce("versions_inserted", F.lit(0)).alias("versions_inserted"),
                         F.coalesce("versions_expired", F.lit(0)).alias("versions_expired"),
                         F.coalesce("products_inserted", F.lit(0)).alias("products_inserted"))


def scd2_integrity_check(dim: DataFrame, open_end: date = OPEN_END) -> DataFrame:
    """Every violation of the type-2 invariants (rows with a NULL product id are exempt)."""
    rows = dim.where(F.col("ProductId").isNotNull())
    nothing = F.lit(None)
    dup = (rows.groupBy("Product_SK").count().where(F.col("count") > 1)
           .select(F.lit("duplicate_key").alias("rule"), nothing.cast("string").alias("ProductId"),
                   "Product_SK"))
    currents = rows.groupBy("ProductId").agg(F.count(F.when(F.col("is_current") == "Y", 1)).alias("n"))
    many = currents.where(F.col("n") > 1).select(F.lit("many_current").alias("rule"), "ProductId",
                                                 nothing.cast("long").alias("Product_SK"))
    none = currents.where(F.col("n") == 0).select(F.lit("no_current").alias("rule"), "ProductId",
                                                  nothing.cast("long").alias("Product_SK"))
    bad = rows.where(F.col("end_date") < F.col("start_date")).select(
        F.lit("bad_interval").alias("rule"), "ProductId", "Product_SK")
    open_rows = rows.where((F.col("is_current") == "Y")
                           & ~F.col("end_date").eqNullSafe(F.lit(open_end))).select(
        F.lit("open_end").alias("rule"), "ProductId", "Product_SK")
    nxt = F.lead("start_date").over(Window.partitionBy("ProductId").orderBy("Product_SK"))
    gaps = (rows.withColumn("__next_start", nxt)
            .where((F.col("is_current") == "N") & ~F.col("end_date").eqNullSafe(F.col("__next_start")))
            .select(F.lit("gap").alias("rule"), "ProductId", "Product_SK"))
    return dup.unionByName(many).unionByName(none).unionByName(bad).unionByName(open_rows).unionByName(gaps)


# ---------------------------------------------------------------- fact and silver reports

def _current_versions(fact: DataFrame, dim: DataFrame, columns: list[str]) -> DataFrame:
    current = dim.where(F.col("is_current") == "Y").select("Product_SK", *columns)
    return inner_join_dimension(fact, current, "Product_SK")


def category_net_sales(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rounded net sales per category, over facts bound to current versions only."""
    joined = _current_versions(fact.select("Product_SK", "Final_Price"), dim, ["Category"])
    return joined.groupBy("Category").agg(round_half_up(F.sum("Final_Price")).alias("Final"))


def category_list_price_gold(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rounded sum of unit list prices per category in gold (current versions), by category."""
    joined = _current_versions(fact.select("Product_SK", "ListPrice"), dim, ["Category"])
    return (joined.groupBy("Category").agg(round_half_up(F.sum("ListPrice")).alias("Final"))
            .orderBy(F.col("Category").asc_nulls_first()))


def category_list_price_silver(silver: DataFrame) -> DataFrame:
    """The same control total straight from silver, by the row's own category."""
    return (silver.groupBy("Category").agg(round_half_up(F.sum("ListPrice")).alias("Final"))
            .orderBy(F.col("Category").asc_nulls_first()))


def layer_totals_reconciliation(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold and silver list price totals per category side by side, with their difference."""
    return compare_totals(gold, silver, "Category", "Final", "gold_total", "silver_total")


def orders_with_product_version(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each bound fact with the version it was loaded against, expired or current."""
    versions = dim.select("Product_SK", "ProductId", "Category", "SubCategory", "is_current",
                          "processed_date", "start_date", "end_date")
    return inner_join_dimension(fact, versions, "Product_SK").select(
        *FACT_COLUMNS, "ProductId", "Category", "SubCategory", "is_current", "processed_date",
        "start_date", "end_date").orderBy("OrderId")


def fact_duplicate_orders(fact: DataFrame) -> DataFrame:
    """Order ids on more than one fact row (the fact's grain check)."""
    return check_duplicates(fact, "OrderId", "order_count")


def fact_key_profile(fact: DataFrame) -> DataFrame:
    """Total rows, distinct order ids and non-NULL order ids of the fact."""
    return key_profile(fact, "OrderId")


def daily_net_sales_rolling(silver: DataFrame) -> DataFrame:
    """Net sales per order day with the trailing seven calendar days' total."""
    daily = (silver.where(F.col("OrderDate").isNotNull())
             .groupBy("OrderDate").agg(F.sum("Final_Price").alias("net_sales")))
    return trailing_window(daily, "OrderDate", "net_sales", 7, include_current=True,
                           aggregates={"rolling_7d": F.sum})


def region_segment_net_sales(silver: DataFrame) -> DataFrame:
    """Orders, rows, gross and net value and mean discount per region, segment and year."""
    return silver.groupBy("Region", "Segment", F.year("OrderDate").alias("order_year")).agg(
        F.count_distinct("OrderId").alias("orders"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("Total_Sales").alias("gross_sales"),
        F.sum("Final_Price").alias("net_sales"),
        F.avg("DiscountPercent").alias("avg_discount"))


def top_cities_per_region(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest net sales in each region."""
    cities = silver.groupBy("Region", "City").agg(F.sum("Final_Price").alias("net_sales"))
    rank = F.row_number().over(Window.partitionBy("Region").orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("City").asc_nulls_first()))
    return (cities.withColumn("city_rank", rank).where(F.col("city_rank") <= k)
            .select("Region", "city_rank", "City", "net_sales"))


def discount_band(v) -> F.Column:
    return (F.when(v.isNull(), "missing").when((v < 0) | (v > 100), "invalid")
            .when(v == 0, "none").when(v <= 10, "0-10").when(v <= 20, "10-20")
            .when(v <= 30, "20-30").when(v <= 50, "30-50").otherwise("50-100"))


def discount_band_summary(silver: DataFrame) -> DataFrame:
    """Rows, gross and net value and the value given away, per discount band."""
    both = F.col("Total_Sales").isNotNull() & F.col("Final_Price").isNotNull()
    return silver.groupBy(discount_band(F.col("DiscountPercent")).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("Total_Sales").alias("gross_sales"),
        F.sum("Final_Price").alias("net_sales"),
        F.sum(F.when(both, F.col("Total_Sales") - F.col("Final_Price"))).alias("discount_value"))


def approx_order_value_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row counts with approximate median and 90th percentile of net value per segment."""
    rows = silver.where(F.col("Final_Price").isNotNull())
    q = F.percentile_approx("Final_Price", [0.5, 0.9], accuracy)
    return (rows.groupBy("Segment").agg(F.count(F.lit(1)).alias("row_count"), q.alias("__q"))
            .select("Segment", "row_count", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


# ---------------------------------------------------------------- feed checks

# Data-dictionary rules of the order feed, checked in this order.
def validation_rules() -> list[tuple[str, F.Column]]:
    disc, qty = F.col("DiscountPercent"), F.col("Quantity")
    return [
        ("missing_order_id", F.col("OrderId").isNull()),
        ("missing_order_date", F.col("OrderDate").isNull()),
        ("missing_product_id", F.col("ProductId").isNull()),
        ("bad_quantity", qty.isNull() | (qty < 1)),
        ("bad_discount", disc.isNotNull() & ((disc < 0) | (disc > 100))),
        ("bad_price", F.col("ListPrice").isNull() | (F.col("ListPrice") < 0)
         | F.col("CostPrice").isNull() | (F.col("CostPrice") < 0)),
    ]


def order_feed_violations(feed: DataFrame) -> DataFrame:
    """Feed rows breaking a rule, with the first rule broken; the other rows are clean."""
    reason = None
    for name, cond in validation_rules():
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
    return (feed.select("OrderId", "source_file", "landed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def landing_file_audit(feed: DataFrame) -> DataFrame:
    """Per landing file: landing time, rows, distinct orders, NULL dates, late rows, date range."""
    late = F.col("OrderDate") < F.date_sub(utc_date("landed_at"), 1)
    return feed.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("OrderId").alias("distinct_orders"),
        F.count(F.when(F.col("OrderDate").isNull(), 1)).alias("null_dates"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.min("OrderDate").alias("min_order_date"),
        F.max("OrderDate").alias("max_order_date"))


def skipped_rows(feed: DataFrame, bronze_with_batches: DataFrame) -> DataFrame:
    """Whole feed rows that the strict bronze mark left out, with their batch and its mark."""
    rows = feed.withColumn("batch_month", landing_month("landed_at"))
    months = rows.select("batch_month").distinct()
    loaded_max = bronze_with_batches.groupBy("batch_month").agg(F.max("OrderDate").alias("__max"))
    # One row per landing month, so this window is tiny.
    earlier = Window.orderBy("batch_month").rowsBetween(Window.unboundedPreceding, -1)
    marks = (months.join(loaded_max, "batch_month", "left")
             .select("batch_month", F.max("__max").over(earlier).alias("mark")))
    joined = rows.join(F.broadcast(marks), "batch_month")
    return joined.where(F.col("OrderDate").isNull() | (F.col("OrderDate") <= F.col("mark")))


def orders_skipped_by_mark(feed: DataFrame, bronze_with_batches: DataFrame) -> DataFrame:
    """Feed rows the strict bronze mark never loaded, with the mark in force for their batch."""
    skipped = skipped_rows(feed, bronze_with_batches)
    return skipped.select("OrderId", "OrderDate", "source_file", "batch_month", "mark",
                          F.when(F.col("OrderDate").isNull(), "null_date")
                          .otherwise("not_after_mark").alias("reason"))


def recover_late_orders(wh: OrderWarehouse, feed: DataFrame) -> DataFrame:
    """Load the dated orders that the marks skipped; returns the fact rows added.

    Of an order that was skipped several times, the row that landed last is taken.
    """
    skipped = skipped_rows(feed, wh.with_batches("bronze")).where(
        F.col("OrderId").isNotNull() & F.col("OrderDate").isNotNull()).select(*feed.columns)
    order = total_order(skipped, [F.col("landed_at").desc(), F.col("source_file").desc()],
                        exclude=("landed_at", "source_file"))
    return wh.recover(latest_per_key(skipped, ["OrderId"], order))


def create_order_source(spark: SparkSession, csv_path: str, store: TableStore) -> DataFrame:
    """Create or replace the order source table from landed CSV files without a declared schema.

    Spaces in column names become underscores.
    """
    store.ensure_databases(["source"])
    store.replace(sanitize_column_names(read_csv_inferred(spark, csv_path)), "source", "orders")
    return store.read("source", "orders")


# ---------------------------------------------------------------- runnable jobs

_LOADED: DerivedTables[OrderWarehouse] = DerivedTables(["order_feed"])
_LOADED_BY_BATCH: DerivedTables[OrderWarehouse] = DerivedTables(["order_feed"])


def loaded_orders(spark: SparkSession, source_dir: str) -> OrderWarehouse:
    """The order tables after every landed batch, loaded once per session until the feed changes.

    The catch-up load writes the same tables as running the batches one by
    one (the test suite checks this) in a handful of jobs.
    """
    return _LOADED.get(spark, source_dir, lambda: catch_up_load(spark, source_dir))


def orders_loaded_by_batch(spark: SparkSession, source_dir: str) -> OrderWarehouse:
    """The order tables as the scheduled load leaves them, each batch appended to the earlier ones."""
    return _LOADED_BY_BATCH.get(spark, source_dir, lambda: run_incremental_load(spark, source_dir)[0])


def run_incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take every landed batch through bronze, silver, dimension and fact; one row per batch.

    The loaded tables become the ones the session's order reports read.
    """
    state = _LOADED.state(spark, source_dir)
    wh, reports = run_incremental_load(spark, source_dir)
    for shared in (_LOADED, _LOADED_BY_BATCH):
        shared.keep(spark, source_dir, state, wh)
    return report_frame(spark, reports)


def run_incremental_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders, appended batch by batch after the table's own date mark."""
    return orders_loaded_by_batch(spark, source_dir).bronze()


def run_incremental_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders, appended batch by batch with line totals."""
    return orders_loaded_by_batch(spark, source_dir).silver()


def run_scd2_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 product dimension after one published change per batch."""
    return orders_loaded_by_batch(spark, source_dir).dimension()


def run_incremental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, each row bound to the product version current in its batch."""
    return orders_loaded_by_batch(spark, source_dir).fact()


def run_current_product_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every product."""
    return current_product_snapshot(loaded_orders(spark, source_dir).dimension())


def run_product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of products that changed, numbered."""
    return product_version_history(loaded_orders(spark, source_dir).dimension())


# Product whose versions the spot-check queries look at by default.
SPOT_CHECK_PRODUCT = "ELE-PH-99000001"


def run_facts_for_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts bound to a surrogate key given as text."""
    wh = loaded_orders(spark, source_dir)
    first = (wh.dimension().where(F.col("ProductId") == SPOT_CHECK_PRODUCT)
             .agg(F.min("Product_SK")).first()[0])
    return facts_for_product_key(wh.fact(), "" if first is None else str(first))


# Products whose history is traced by default.
TRACED_PRODUCTS = [SPOT_CHECK_PRODUCT, "ELE-PR-10000014", "HL-LT-10000011", "OFF-PA-10004041"]


def run_trace_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of a few products under watch."""
    return trace_products(loaded_orders(spark, source_dir).dimension(), TRACED_PRODUCTS)


def run_product_versions_by_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions with a given category or subcategory."""
    return product_versions_by_attribute(loaded_orders(spark, source_dir).dimension(),
                                         "Outdoor", "Audio")


def run_latest_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five newest versions."""
    return latest_dimension_rows(loaded_orders(spark, source_dir).dimension())


def run_dimension_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's version valid on a date."""
    return dimension_as_of(loaded_orders(spark, source_dir).dimension(), date(2024, 1, 1))


def run_dimension_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions inserted and expired per batch month."""
    return dimension_version_changes(loaded_orders(spark, source_dir).dimension())


def run_order_catch_up_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill all landed batches in one pass; one row per written table with its row count.

    The loaded tables become the ones the session's order reports read.
    """
    state = _LOADED.state(spark, source_dir)
    wh = _LOADED.keep(spark, source_dir, state, catch_up_load(spark, source_dir))
    counts = [("bronze", "bronze_orders", wh.bronze().count()),
              ("silver", "silver_orders", wh.silver().count()),
              ("gold", "dim_product", wh.dimension().count()),
              ("gold", "fact_sales", wh.fact().count())]
    return spark.createDataFrame(counts, "layer STRING, table_name STRING, row_count BIGINT")


def run_scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the type-2 invariants."""
    return scd2_integrity_check(loaded_orders(spark, source_dir).dimension())


def run_fact_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain checks on the fact's order id."""
    return fact_duplicate_orders(loaded_orders(spark, source_dir).fact())


def run_fact_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain checks on the fact's order id."""
    return fact_key_profile(loaded_orders(spark, source_dir).fact())


def run_category_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per category over current versions."""
    wh = loaded_orders(spark, source_dir)
    return category_net_sales(wh.fact(), wh.dimension())


def run_category_list_price_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per category over current versions."""
    wh = loaded_orders(spark, source_dir)
    return category_list_price_gold(wh.fact(), wh.dimension())


def run_category_list_price_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list price control total from silver."""
    return category_list_price_silver(loaded_orders(spark, source_dir).silver())


def run_layer_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold and silver totals side by side with the gap."""
    wh = loaded_orders(spark, source_dir)
    return layer_totals_reconciliation(category_list_price_gold(wh.fact(), wh.dimension()),
                                       category_list_price_silver(wh.silver()))


def run_orders_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bound fact with its product version."""
    wh = loaded_orders(spark, source_dir)
    return orders_with_product_version(wh.fact(), wh.dimension())


def run_daily_net_sales_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per day with a trailing seven-day total."""
    return daily_net_sales_rolling(loaded_orders(spark, source_dir).silver())


def run_region_segment_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, gross and net value, mean discount per region, segment, year."""
    return region_segment_net_sales(loaded_orders(spark, source_dir).silver())


def run_top_cities_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five cities with the highest net sales per region."""
    return top_cities_per_region(loaded_orders(spark, source_dir).silver())


def run_discount_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and value given away per discount band."""
    return discount_band_summary(loaded_orders(spark, source_dir).silver())


def run_approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of net value per segment."""
    return approx_order_value_quantiles(loaded_orders(spark, source_dir).silver())


def run_orders_skipped_by_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows the strict date mark never loads, with the mark."""
    wh = loaded_orders(spark, source_dir)
    return orders_skipped_by_mark(read_feed(spark, source_dir, "order_feed"),
                                  wh.with_batches("bronze"))


def run_landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, late rows, date range and repeats per landing file."""
    return landing_file_audit(read_feed(spark, source_dir, "order_feed"))


def run_order_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid feed rows with their reason into a table and return that table.

    The rows per reason are counted while the quarantine table is written.
    """
    store = TableStore(spark, new_run_folder(spark, "quarantine"), prefix="orders")
    store.ensure_databases(["quarantine"])
    violations = order_feed_violations(read_feed(spark, source_dir, "order_feed"))
    obs = Observation(f"quarantine-{uuid.uuid4().hex[:8]}")
    names = [name for name, _ in validation_rules()]
    counted = violations.observe(obs, *[F.count(F.when(F.col("reason") == n, 1)).alias(n) for n in names])
    store.replace(counted, "quarantine", "order_feed")
    for name in names:
        log.info("quarantined %d rows: %s", obs.get[name], name)
    return store.read("quarantine", "order_feed")


def run_late_order_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed batch into new tables, then the late orders; returns the orders recovered."""
    return recover_late_orders(catch_up_load(spark, source_dir), read_feed(spark, source_dir, "order_feed"))
