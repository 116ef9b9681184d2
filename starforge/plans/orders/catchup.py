"""Catch-up load: all landed batches of the order feed in one set-based pass.

Running the batches one after another is what a scheduled load does, but a
backfill of months of history pays a fixed cost per batch.  The strict date
marks make every batch's outcome a closed form, so the catch-up computes the
same four tables directly:

* the bronze mark in force for batch ``m`` is the largest order date of all
  feed rows that landed before ``m`` (each append moves the mark to the
  batch's own maximum whenever that is later), and silver and the fact move
  with it, so a row is loaded in its landing batch exactly when its date is
  after that running maximum;
* the product dimension changes only in batches that stage the product, so
  each product's versions follow from its own sequence of staged attributes,
  folded JVM-side with ``aggregate`` (one element per batch the product was
  staged in); a NULL product id adds one current row per batch;
* surrogate keys number all versions by (batch, product id), which is the
  order in which the batch runner hands them out;
* a fact row binds to the version of its product that was current in its
  batch: an equi-join on the product id plus the version's batch interval.

The tables are written in the batch runner's layout (partitioned by
batch clock, every partition committed), so scheduled loads continue
from where the catch-up stopped.
"""

from __future__ import annotations

from datetime import date, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import gross_amount, net_amount
from starforge.operators.dedup import latest_per_key
from starforge.operators.joins import bounded_broadcast, matchable_salt, null_key_salt
from starforge.operators.keys import number_rows
from starforge.operators.scd2 import OPEN_END
from starforge.plans.orders.load import (DIM_COLUMNS, FACT_COLUMNS, LOAD_COLUMN, TRACKED,
                                         OrderWarehouse, feed_batches, landing_month)
from starforge.session import checkpoint_root, new_run_folder
from starforge.sources import ORDER_COLUMNS
from starforge.sources.feeds import read_order_landings
from starforge.sources.tables import mark_committed

_VERSION = "struct<m:date,c:string,s:string>"


def batch_clocks(batches) -> tuple[F.Column, F.Column]:
    """Literal maps batch month -> clock (epoch micros) and -> clock date (UTC)."""
    now_map = F.create_map(*[x for b in batches
                             for x in (F.lit(b.month), F.lit(b.landed_until))])
    day_map = F.create_map(*[x for b in batches
                             for x in (F.lit(b.month), F.lit(b.now.astimezone(timezone.utc).date()))])
    return now_map, day_map


def rows_to_load(feed: DataFrame, mark: date | None = None) -> DataFrame:
    """The feed rows that loading its landing months in order keeps, with ``batch_month``.

    A month's rows are kept if dated after everything that landed earlier: in the months
    before it and, as ``mark``, in earlier loads.
    """
    rows = feed.withColumn("batch_month", landing_month("landed_at"))
    # The window runs over one row per landing month, and the marks are broadcast back.
    per_batch = rows.groupBy("batch_month").agg(F.max("OrderDate").alias("__max"))
    earlier = Window.orderBy("batch_month").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_month", F.greatest(
        F.max("__max").over(earlier), F.lit(mark).cast("date")).alias("__mark"))
    return (rows.join(F.broadcast(marks), "batch_month")
            .where(F.col("OrderDate").isNotNull()
                   & (F.col("__mark").isNull() | (F.col("OrderDate") > F.col("__mark"))))
            .drop("__mark"))


def staged_products(rows: DataFrame) -> DataFrame:
    """One row per (batch, product) with the attributes of the batch's latest order."""
    return latest_per_key(
        rows.select("batch_month", "ProductId", *TRACKED, "OrderDate", "OrderId"),
        ["batch_month", "ProductId"],
        [F.col("OrderDate").desc_nulls_last(), F.col("OrderId").desc_nulls_last(),
         F.col("Category").asc_nulls_first(), F.col("SubCategory").asc_nulls_first()])


def product_versions(staged: DataFrame) -> DataFrame:
    """The versions that staged attributes give: product, attributes, ``start_m``, ``end_m``.

    A version starts in the batch that first stages its attributes and ends where the next
    one starts (NULL while current).  A NULL product id adds a version of its own per batch.
    """
    # Fold each product's staged sequence into its versions (start batch and attributes).
    # A sequence has at most one element per batch, so no group grows with the sales volume;
    # the fold runs JVM-side through ``aggregate``.
    sequences = (staged.where(F.col("ProductId").isNotNull())
                 .groupBy("ProductId")
                 .agg(F.array_sort(F.collect_list(F.struct(
                     F.col("batch_month").alias("m"), F.col("Category").alias("c"),
                     F.col("SubCategory").alias("s")))).alias("seq")))
    init = F.struct(F.lit(None).cast("string").alias("c"), F.lit(None).cast("string").alias("s"),
                    F.array().cast(f"array<{_VERSION}>").alias("v"))

    def step(acc, x):
        changed = ((F.size(acc["v"]) == 0)
                   | F.coalesce(acc["c"] != x["c"], F.lit(False))
                   | F.coalesce(acc["s"] != x["s"], F.lit(False)))
        opened = F.struct(x["c"].alias("c"), x["s"].alias("s"),
                          F.concat(acc["v"], F.array(x)).alias("v"))
        return F.when(changed, opened).otherwise(acc)

    folded = sequences.select("ProductId", F.aggregate("seq", init, step)["v"].alias("v"))
    versions = folded.select("ProductId", "v", F.posexplode("v").alias("__i", "__ver")).select(
        "ProductId", F.col("__ver.c").alias("Category"), F.col("__ver.s").alias("SubCategory"),
        F.col("__ver.m").alias("start_m"),
        F.try_element_at("v", F.col("__i") + 2)["m"].alias("end_m"))
    null_versions = staged.where(F.col("ProductId").isNull()).select(
        "ProductId", "Category", "SubCategory", F.col("batch_month").alias("start_m"),
        F.lit(None).cast("date").alias("end_m"))
    return versions.unionByName(null_versions)


def dimension_rows(versions: DataFrame, now_map: F.Column, day_map: F.Column,
                   max_key: int = 0) -> DataFrame:
    """Dimension rows of new versions, numbered after ``max_key`` by (batch, product id)."""
    order = [F.col("start_m").asc(), F.col("ProductId").asc_nulls_first()]
    return number_rows(versions, order, "Product_SK", offset=max_key).select(
        "Product_SK", "ProductId", "Category", "SubCategory",
        F.when(F.col("end_m").isNull(), "Y").otherwise("N").alias("is_current"),
        F.timestamp_micros(F.element_at(now_map, F.col("start_m"))).alias("processed_date"),
        F.element_at(day_map, F.col("start_m")).alias("start_date"),
        F.coalesce(F.element_at(day_map, F.col("end_m")), F.lit(OPEN_END)).alias("end_date"),
        "start_m", "end_m")


def advance_dimension(dim: DataFrame, feed: DataFrame, mark: date | None = None) -> DataFrame:
    """The type-2 dimension ``dim`` after the landing months of ``feed``, applied in order.

    ``mark`` is the latest order date of earlier loads.  The current versions take part as if
    staged before the first month, so they end where a month brings other attributes.
    """
    batches = feed_batches(feed)
    if not batches:
        return dim
    now_map, day_map = batch_clocks(batches)
    before = F.lit(date(1900, 1, 1))
    is_current = F.coalesce(F.col("is_current") == "Y", F.lit(False)) & F.col("ProductId").isNotNull()
    current = dim.where(is_current)
    known = current.select(before.alias("batch_month"), "ProductId", *TRACKED)
    staged = staged_products(rows_to_load(feed, mark)).select("batch_month", "ProductId", *TRACKED)
    checkpoint_root(dim.sparkSession)
    versions = product_versions(staged.unionByName(known)).checkpoint()
    ended = versions.where((F.col("start_m") == before) & F.col("end_m").isNotNull()).select(
        "ProductId", F.element_at(day_map, F.col("end_m")).alias("__ended"))
    kept = current.join(ended, "ProductId", "left").select(
        *[c for c in DIM_COLUMNS if c not in ("is_current", "end_date")],
        F.when(F.col("__ended").isNull(), "Y").otherwise("N").alias("is_current"),
        F.coalesce("__ended", "end_date").alias("end_date"))
    max_key = dim.agg(F.max("Product_SK")).first()[0] or 0
    new = dimension_rows(versions.where(F.col("start_m") > before), now_map, day_map, max_key)
    return dim.where(~is_current).unionByName(kept).unionByName(new.select(*DIM_COLUMNS))


def catch_up_tables(feed: DataFrame) -> dict[str, DataFrame]:
    """The bronze, silver, dimension and fact tables after loading every batch in order."""
    batches = feed_batches(feed)
    if not batches:
        raise ValueError("the order feed has no landed rows")
    now_map, day_map = batch_clocks(batches)
    loaded = rows_to_load(feed)

    bronze = loaded.select(*ORDER_COLUMNS,
                           F.timestamp_micros(F.element_at(now_map, F.col("batch_month"))).alias("loaded_at"),
                           "batch_month")
    silver = bronze.select(
        *ORDER_COLUMNS, "loaded_at",
        gross_amount("ListPrice", "Quantity").alias("Total_Sales"),
        net_amount("ListPrice", "Quantity", "DiscountPercent").alias("Final_Price"),
        F.timestamp_micros(F.element_at(now_map, F.col("batch_month"))).alias("processed_date"),
        "batch_month")

    all_versions = product_versions(staged_products(silver))
    dim = dimension_rows(all_versions, now_map, day_map)

    spans, small = bounded_broadcast(dim.where(F.col("ProductId").isNotNull())
                                     .select(F.col("ProductId").alias("__pid"), "Product_SK",
                                             "start_m", "end_m"))
    # Above the broadcast limit, NULL product ids are salted so they spread over the shuffle.
    silver_side = silver.withColumn("__salt", F.lit(0).cast("long") if small
                                    else null_key_salt(silver, "ProductId"))
    spans = spans.withColumn("__rsalt", matchable_salt("__pid"))
    in_span = ((silver_side["ProductId"] == spans["__pid"])
               & (silver_side["__salt"] == spans["__rsalt"])
               & (spans["start_m"] <= silver_side["batch_month"])
               & (spans["end_m"].isNull() | (silver_side["batch_month"] < spans["end_m"])))
    fact = silver_side.join(spans, in_span, "left").select(
        F.col("OrderId").cast("string").alias("OrderId"), "OrderDate",
        F.col("PostalCode").cast("string").alias("PostalCode"),
        *[c for c in FACT_COLUMNS[3:-1]], "Product_SK", "batch_month")
    def by_clock(table: DataFrame) -> DataFrame:
        clock = F.element_at(now_map, F.col("batch_month"))
        return table.withColumn(LOAD_COLUMN, clock).drop("batch_month")

    return {"bronze": by_clock(bronze), "silver": by_clock(silver), "fact": by_clock(fact),
            "dim": dim.select(*DIM_COLUMNS), "last_batch": batches[-1]}


def catch_up_load(spark: SparkSession, source_dir: str, root: str | None = None,
                  fmt: str = "parquet") -> OrderWarehouse:
    """Write the four incremental tables for every landed batch in one pass."""
    root = (root or new_run_folder(spark, "orders")).rstrip("/")
    tables = catch_up_tables(read_order_landings(spark, source_dir, fmt))
    for step in ("bronze", "silver", "fact"):
        path = f"{root}/{OrderWarehouse.TABLES[step]}"
        tables[step].write.mode("overwrite").partitionBy(LOAD_COLUMN).parquet(path)
        mark_committed(spark, path, LOAD_COLUMN)
    tables["dim"].write.mode("overwrite").parquet(
        f"{root}/{OrderWarehouse.TABLES['dim']}/{LOAD_COLUMN}={tables['last_batch'].landed_until}")
    return OrderWarehouse(spark, root)
