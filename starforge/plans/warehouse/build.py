"""The sales warehouse: raw CRM/ERP feeds -> bronze -> silver -> gold star schema.

Bronze keeps the feeds as typed tables.  Silver cleanses them: deduplicated
customers, repaired sales lines, rebuilt product end dates, conformed keys.
Gold is a star schema: a customer and a product dimension with dense
surrogate keys and a sales fact pointing at them.  ``refresh_warehouse``
rebuilds all fifteen tables in dependency order with one run time; every
table is replaced, never appended, so a rerun (or a rerun after a failure)
ends with the same tables.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import (COUNTRY_SYNONYMS, GENDER_CODES, GENDER_SYNONYMS,
                                 MARITAL_STATUS_CODES, PRODUCT_LINE_CODES, category_id,
                                 decode_codes, decode_synonyms, normalize_values, null_after,
                                 parse_int_date, prefer_source, product_number, remove_separator,
                                 repair_amount, repair_price, strip_prefix, trim_spaces,
                                 utc_instant)
from starforge.operators.dedup import latest_per_key
from starforge.operators.joins import left_join_dimension
from starforge.operators.keys import number_rows
from starforge.operators.ordering import total_order
from starforge.operators.versions import derive_end_dates
from starforge.session import new_run_folder
from starforge.sources import WAREHOUSE_FEEDS, TableStore, read_feed
from starforge.sources.derived import DerivedTables

log = logging.getLogger("starforge")

# Default run clock.  A fixed clock makes loads reproducible; pass the real
# time as ``run_time`` for production loads.
DEFAULT_RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

SILVER_TABLES = ("silver_customers", "silver_products", "silver_sales",
                 "silver_demographics", "silver_locations", "silver_categories")
GOLD_TABLES = ("dim_customers", "dim_products", "gold_fact_sales")


# ---------------------------------------------------------------- silver builds

def cleanse_customers(raw: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One row per customer id: the newest row, names trimmed, codes decoded."""
    with_id = raw.where(F.col("cst_id").isNotNull())
    order = total_order(with_id, [F.col("cst_create_date").desc_nulls_last()],
                        exclude=("cst_id", "cst_create_date"))
    latest = latest_per_key(with_id, ["cst_id"], order)
    return latest.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        utc_instant(run_time).alias("dwh_create_date"))


def cleanse_products(raw: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Product versions with category id, product number, filled cost and rebuilt end dates.

    End dates are derived per full raw key before it is split, so a product
    number filed under two category ids keeps two open versions.
    """
    kept = raw.where(F.col("prd_id").isNotNull())
    order = total_order(kept, [F.col("prd_start_dt").asc_nulls_first()],
                        exclude=("prd_key", "prd_start_dt"))
    versions = derive_end_dates(kept, ["prd_key"], "prd_start_dt", "prd_end_dt", order)
    return versions.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0.0)).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt", "prd_end_dt",
        utc_instant(run_time).alias("dwh_create_date"))


def cleanse_sales(raw: DataFrame, run_time: datetime = DEFAULT_RUN_TIME,
                  keep_raw: bool = False) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price; no line is dropped.

    Both repairs read the raw values in one projection.  ``keep_raw`` adds the
    raw columns with a ``raw_`` prefix, for audits of what each rule changed.
    """
    cols = [
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        utc_instant(run_time).alias("dwh_create_date"),
    ]
    if keep_raw:
        cols += [F.col(c).alias(f"raw_{c}") for c in
                 ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price")]
    return raw.select(*cols)


def cleanse_demographics(raw: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Legacy 'NAS' prefix removed, future birth dates blanked, gender spellings decoded."""
    today = run_time.astimezone(timezone.utc).date()
    return raw.select(
        strip_prefix("CID", "NAS").alias("CID"),
        null_after("BDATE", today).alias("BDATE"),
        decode_synonyms("GEN", GENDER_SYNONYMS).alias("GEN"),
        utc_instant(run_time).alias("dwh_create_date"))


def cleanse_locations(raw: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Hyphens removed from ids (so they join CRM keys) and country names normalized."""
    return raw.select(
        remove_separator("CID", "-").alias("CID"),
        normalize_values("CNTRY", COUNTRY_SYNONYMS).alias("CNTRY"),
        utc_instant(run_time).alias("dwh_create_date"))


def cleanse_categories(raw: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The category master unchanged, plus the load time."""
    return raw.select("ID", "CAT", "SUBCAT", "MAINTENANCE",
                      utc_instant(run_time).alias("dwh_create_date"))


# ---------------------------------------------------------------- gold builds

def build_dim_customers(customers: DataFrame, demographics: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Customers merged with ERP demographics and locations, numbered by customer id.

    Repeated ERP ids multiply a customer's rows, as a left join does.
    """
    demo = demographics.select(F.col("CID").alias("__demo_cid"), "BDATE",
                               F.col("GEN").alias("__erp_gender"))
    loc = locations.select(F.col("CID").alias("__loc_cid"), "CNTRY")
    merged = left_join_dimension(customers, demo, "cst_key", "__demo_cid",
                                 ["BDATE", "__erp_gender"])
    merged = left_join_dimension(merged, loc, "cst_key", "__loc_cid", ["CNTRY"])
    rows = merged.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("CNTRY").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "__erp_gender").alias("gender"),
        F.col("BDATE").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    order = total_order(rows, [F.col("customer_id").asc_nulls_first()], exclude=("customer_id",))
    return number_rows(rows, order, "customer_key")


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with category attributes, numbered by start date and number."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select(F.col("ID").alias("__cat_id"), "CAT", "SUBCAT", "MAINTENANCE")
    joined = left_join_dimension(current, cats, "cat_id", "__cat_id",
                                 ["CAT", "SUBCAT", "MAINTENANCE"])
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("CAT").alias("category"),
        F.col("SUBCAT").alias("subcategory"),
        F.col("MAINTENANCE").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    order = total_order(rows, [F.col("start_date").asc_nulls_first(),
                               F.col("product_number").asc_nulls_first()],
                        exclude=("start_date", "product_number"))
    return number_rows(rows, order, "product_key")


def bind_sales_keys(sales: DataFrame, dim_products: DataFrame,
                    dim_customers: DataFrame) -> DataFrame:
    """Silver sales lines with ``product_key`` and ``customer_key`` (NULL when unmatched).

    Every line binds to the current product version, whatever its order date.
    """
    with_product = left_join_dimension(sales, dim_products, "sls_prd_key", "product_number",
                                       ["product_key"])
    return left_join_dimension(with_product, dim_customers, "sls_cust_id", "customer_id",
                               ["customer_key"])


def build_fact_sales(sales: DataFrame, dim_products: DataFrame,
                     dim_customers: DataFrame) -> DataFrame:
    """The sales fact: cleansed lines with surrogate keys; orphan lines are kept."""
    return bind_sales_keys(sales, dim_products, dim_customers).select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


# ---------------------------------------------------------------- layer loads

@dataclass
class LoadResult:
    layer: str
    table_name: str
    row_count: int


# Independent tables of one layer are written by concurrent Spark jobs.
LAYER_PARALLELISM = 6


def _write_all(store: TableStore, layer: str, builds: dict) -> list[LoadResult]:
    """Write each ``name -> DataFrame factory`` of a layer; results in the given order."""
    def write(name):
        return LoadResult(layer, name, store.replace(builds[name](), layer, name))

    with ThreadPoolExecutor(max_workers=LAYER_PARALLELISM) as pool:
        return list(pool.map(write, builds))


def load_bronze(spark: SparkSession, source_dir: str, store: TableStore,
                fmt: str = "parquet", csv_null_value: str | None = None,
                feeds: Iterable[str] = WAREHOUSE_FEEDS) -> list[LoadResult]:
    """Write the feeds, typed and otherwise untouched, to bronze tables."""
    store.ensure_databases(["bronze"])
    return _write_all(store, "bronze", {
        feed: (lambda feed=feed: read_feed(spark, source_dir, feed, fmt, csv_null_value))
        for feed in feeds})


SILVER_BUILDS = {
    "silver_customers": (cleanse_customers, "crm_cust_info"),
    "silver_products": (cleanse_products, "crm_prd_info"),
    "silver_sales": (cleanse_sales, "crm_sales_details"),
    "silver_demographics": (cleanse_demographics, "erp_cust_az12"),
    "silver_locations": (cleanse_locations, "erp_loc_a101"),
    "silver_categories": (cleanse_categories, "erp_px_cat_g1v2"),
}
DIMENSION_BUILDS = {
    "dim_customers": (build_dim_customers,
                      ("silver_customers", "silver_demographics", "silver_locations")),
    "dim_products": (build_dim_products, ("silver_products", "silver_categories")),
}
# The tables that each table is built from.
TABLE_SOURCES = ({name: (feed,) for name, (_, feed) in SILVER_BUILDS.items()}
                 | {name: sources for name, (_, sources) in DIMENSION_BUILDS.items()}
                 | {"gold_fact_sales": ("silver_sales", "dim_products", "dim_customers")})


def load_silver(store: TableStore, run_time: datetime = DEFAULT_RUN_TIME,
                tables: Iterable[str] = SILVER_TABLES) -> list[LoadResult]:
    """Cleanse bronze tables into silver tables."""
    store.ensure_databases(["silver"])

    def build(name: str) -> DataFrame:
        cleanse, feed = SILVER_BUILDS[name]
        return cleanse(store.read("bronze", feed), run_time)

    return _write_all(store, "silver", {name: (lambda name=name: build(name)) for name in tables})


def load_gold(store: TableStore, tables: Iterable[str] = GOLD_TABLES) -> list[LoadResult]:
    """Build the dimensions from the written silver tables, then the fact from the dimensions."""
    store.ensure_databases(["gold"])

    def build(name: str) -> DataFrame:
        join, sources = DIMENSION_BUILDS[name]
        return join(*[store.read("silver", source) for source in sources])

    results = _write_all(store, "gold", {name: (lambda name=name: build(name))
                                         for name in tables if name in DIMENSION_BUILDS})
    if "gold_fact_sales" in tables:
        fact = build_fact_sales(store.read("silver", "silver_sales"), store.read("gold", "dim_products"),
                                store.read("gold", "dim_customers"))
        results.append(LoadResult("gold", "gold_fact_sales",
                                  store.replace(fact, "gold", "gold_fact_sales")))
    return results


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str | None = None,
                      run_time: datetime = DEFAULT_RUN_TIME, fmt: str = "parquet",
                      prefix: str = "warehouse") -> tuple[TableStore, list[LoadResult]]:
    """Rebuild bronze, silver and gold in dependency order; return the store and row counts."""
    store = TableStore(spark, root or new_run_folder(spark, "warehouse"), prefix)
    results: list[LoadResult] = []
    for layer, step in (("bronze", lambda: load_bronze(spark, source_dir, store, fmt)),
                        ("silver", lambda: load_silver(store, run_time)),
                        ("gold", lambda: load_gold(store))):
        started = time.monotonic()
        layer_results = step()
        log.info("%s layer: %d tables, %d rows in %.1f s", layer, len(layer_results),
                 sum(r.row_count for r in layer_results), time.monotonic() - started)
        results += layer_results
    return store, results


def results_frame(spark: SparkSession, results: list[LoadResult], with_layer: bool = True) -> DataFrame:
    rows = [((r.layer, r.table_name, r.row_count) if with_layer else (r.table_name, r.row_count))
            for r in results]
    schema = ("layer STRING, table_name STRING, row_count BIGINT" if with_layer
              else "table_name STRING, row_count BIGINT")
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- shared build per session

def needed_tables(name: str) -> set[str]:
    """A table and all that it is built from, directly or not."""
    return {name}.union(*map(needed_tables, TABLE_SOURCES.get(name, ())))


class WarehouseOnDemand:
    """A warehouse whose tables are written, with what they are built from, when first read."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.store = TableStore(spark, new_run_folder(spark, "warehouse"))
        self.root = self.store.root
        self.source_dir = source_dir
        self._written: set[str] = set()
        self._lock = threading.Lock()

    def read(self, layer: str, name: str) -> DataFrame:
        with self._lock:
            missing = needed_tables(name) - self._written
            layers = [[t for t in tables if t in missing]
                      for tables in (WAREHOUSE_FEEDS, SILVER_TABLES, GOLD_TABLES)]
            if layers[0]:
                load_bronze(self.store.spark, self.source_dir, self.store, feeds=layers[0])
            if layers[1]:
                load_silver(self.store, tables=layers[1])
            if layers[2]:
                load_gold(self.store, layers[2])
            self._written |= missing
        return self.store.read(layer, name)


_BUILT: DerivedTables[TableStore | WarehouseOnDemand] = DerivedTables(WAREHOUSE_FEEDS)


def built_warehouse(spark: SparkSession, source_dir: str) -> TableStore | WarehouseOnDemand:
    """The session's warehouse of ``source_dir`` for the reports; a new one once a feed changes."""
    return _BUILT.get(spark, source_dir, lambda: WarehouseOnDemand(spark, source_dir))


# ---------------------------------------------------------------- runnable jobs

def run_warehouse_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six feeds into bronze tables; one row per feed with its row count."""
    store = TableStore(spark, new_run_folder(spark, "bronze"))
    return results_frame(spark, load_bronze(spark, source_dir, store), with_layer=False)


def run_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole warehouse; one row per written table with its row count.

    The refreshed warehouse becomes the one the session's reports read.
    """
    state = _BUILT.state(spark, source_dir)
    store, results = refresh_warehouse(spark, source_dir)
    _BUILT.keep(spark, source_dir, state, store)
    return results_frame(spark, results)


def _table_job(layer: str, name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return built_warehouse(spark, source_dir).read(layer, name)
    job.__name__ = f"run_{name}"
    job.__doc__ = f"The {name} table of a warehouse refreshed from ``source_dir``."
    return job


run_silver_customers = _table_job("silver", "silver_customers")
run_silver_products = _table_job("silver", "silver_products")
run_silver_sales = _table_job("silver", "silver_sales")
run_silver_demographics = _table_job("silver", "silver_demographics")
run_silver_locations = _table_job("silver", "silver_locations")
run_silver_categories = _table_job("silver", "silver_categories")
run_dim_customers = _table_job("gold", "dim_customers")
run_dim_products = _table_job("gold", "dim_products")
run_gold_fact_sales = _table_job("gold", "gold_fact_sales")
