"""Quality checks of the sales warehouse: keys, spaces, code domains, orphans and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quality import (check_primary_key, check_untrimmed,
                                         rule_counts, value_domain)
from starforge.plans.warehouse.build import bind_sales_keys, built_warehouse, cleanse_sales
from starforge.sources import read_feed


def customer_key_violations(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat or are NULL, with their row counts."""
    return check_primary_key(customers, "cst_id")


def untrimmed_names(customers: DataFrame) -> DataFrame:
    """Customer names with leading or trailing spaces, one row per offending value."""
    return check_untrimmed(customers, ["cst_id", "cst_key"], ["cst_firstname", "cst_lastname"])


def customer_code_domain(silver_customers: DataFrame) -> DataFrame:
    """The (gender, marital status) pairs left after cleansing, with customer counts."""
    return value_domain(silver_customers, ["cst_gndr", "cst_marital_status"], "customer_count")


def orphan_sales_lines(silver_sales: DataFrame, dim_products: DataFrame,
                       dim_customers: DataFrame) -> DataFrame:
    """Sales lines that found no product, no customer, or neither in the star schema."""
    bound = bind_sales_keys(silver_sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id"),
                            dim_products, dim_customers)
    no_p, no_c = F.col("product_key").isNull(), F.col("customer_key").isNull()
    missing = F.when(no_p & no_c, "both").when(no_p, "product").when(no_c, "customer")
    return (bound.where(no_p | no_c)
            .select(F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
                    missing.alias("missing")))


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """How many lines each sales cleansing rule changed or could not fix."""
    lines = cleanse_sales(raw_sales, keep_raw=True)

    def changed(new: str, old: str):
        return (~F.col(new).eqNullSafe(F.col(old))) & F.col(new).isNotNull()

    def nulled(new: str, old: str):
        return F.col(old).isNotNull() & F.col(new).isNull()

    return rule_counts(lines, {
        "order_date_nulled": nulled("sls_order_dt", "raw_sls_order_dt"),
        "ship_date_nulled": nulled("sls_ship_dt", "raw_sls_ship_dt"),
        "due_date_nulled": nulled("sls_due_dt", "raw_sls_due_dt"),
        "amount_replaced": changed("sls_sales", "raw_sls_sales"),
        "amount_missing": F.col("sls_sales").isNull(),
        "price_replaced": changed("sls_price", "raw_sls_price"),
        "price_missing": F.col("sls_price").isNull(),
    })


def dim_customer_fanout(dim_customers: DataFrame) -> DataFrame:
    """Customer ids with more than one dimension row (a repeated ERP id multiplies them)."""
    return (dim_customers.groupBy("customer_id")
            .agg(F.min("customer_number").alias("customer_number"),
                 F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def product_number_conflicts(dim_products: DataFrame) -> DataFrame:
    """Product numbers current more than once, with the category ids they are filed under."""
    return (dim_products.groupBy("product_number")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.array_join(F.array_sort(F.collect_set("category_id")), ",").alias("category_ids"))
            .where(F.col("row_count") > 1))


# ---------------------------------------------------------------- runnable jobs

def run_customer_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids that repeat or are NULL."""
    return customer_key_violations(read_feed(spark, source_dir, "crm_cust_info"))


def run_untrimmed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw names with leading or trailing spaces."""
    return untrimmed_names(read_feed(spark, source_dir, "crm_cust_info"))


def run_customer_code_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender and marital status pairs after cleansing."""
    return customer_code_domain(built_warehouse(spark, source_dir).read("silver", "silver_customers"))


def run_orphan_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines without a product, a customer, or both."""
    store = built_warehouse(spark, source_dir)
    return orphan_sales_lines(store.read("silver", "silver_sales"),
                              store.read("gold", "dim_products"), store.read("gold", "dim_customers"))


def run_sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines each sales cleansing rule changed or could not fix."""
    return sales_repair_audit(read_feed(spark, source_dir, "crm_sales_details"))


def run_dim_customer_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers repeated in the dimension by repeated ERP ids."""
    return dim_customer_fanout(built_warehouse(spark, source_dir).read("gold", "dim_customers"))


def run_product_number_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers current more than once, with their category ids."""
    return product_number_conflicts(built_warehouse(spark, source_dir).read("gold", "dim_products"))
