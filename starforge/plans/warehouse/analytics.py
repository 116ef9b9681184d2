"""Analytical refinements of the sales reports: customer clusters and a sales forecast.

Both run as distributed Spark work: k-means from Spark MLlib over one
feature row per customer, and per-country trend lines fitted from a handful
of sums per country, so no country's history is collected anywhere.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.warehouse.build import built_warehouse
from starforge.plans.warehouse.reports import join_customers, monthly_sales_by_country
from starforge.session import checkpoint_root


def customer_features(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buying customer: total quantity (NULL if never known), total sales and distinct orders."""
    joined = join_customers(fact.select("customer_key", "order_number", "quantity", "sales_amount"),
                             dim_customers, ["customer_id"])
    return joined.groupBy("customer_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.coalesce(F.sum("sales_amount"), F.lit(0.0)).alias("total_sales"),
        F.count_distinct("order_number").alias("orders"))


def customer_segment_clusters(fact: DataFrame, dim_customers: DataFrame, k: int = 4,
                              seed: int = 42) -> DataFrame:
    """K-means segments of customers on log-scaled, standardized quantity, sales and orders.

    Each row also carries the rule-based tier (NULL without a known quantity), so
    the clusters can be read against it; ``segment_rank`` orders clusters by their mean sales (1 = best).
    """
    # Written once: scaling, the model and the ranking all read the features.
    checkpoint_root(fact.sparkSession)
    feats = customer_features(fact, dim_customers).checkpoint().withColumns({
        "__q": F.log1p(F.greatest(F.col("total_quantity"), F.lit(0)).cast("double")),
        "__s": F.log1p(F.greatest(F.col("total_sales"), F.lit(0.0))),
        "__o": F.log1p(F.col("orders").cast("double"))})
    assembled = VectorAssembler(inputCols=["__q", "__s", "__o"], outputCol="__raw").transform(feats)
    scaled = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    means = clustered.groupBy("cluster").agg(F.avg("total_sales").alias("__mean"))
    # One row per cluster, so the ranking window is tiny.
    ranked = means.select("cluster", F.row_number().over(
        Window.orderBy(F.col("__mean").desc(), "cluster")).alias("segment_rank"))
    q = F.col("total_quantity")
    tier = F.when(q > 40, "Tier-1").when(q >= 20, "Tier-2").when(q < 20, "Tier-3")
    return (clustered.join(F.broadcast(ranked), "cluster")
            .select("customer_id", "total_quantity", "total_sales", "orders",
                    F.col("cluster").cast("int").alias("cluster"),
                    F.col("segment_rank").cast("int").alias("segment_rank"),
                    tier.alias("cust_tier")))


def monthly_sales_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of sales per country from a least squares trend on its history.

    ``monthly`` has ``order_month``, ``country`` and ``total_sales``.  A
    country with a single month of history forecasts that month's level.
    """
    t = (F.year("order_month") * 12 + F.month("order_month")).cast("double")
    y = F.col("total_sales")
    hist = monthly.where(y.isNotNull())
    sums = hist.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"), F.max("order_month").alias("last_month"))
    n = F.col("n").cast("double")
    var = F.col("stt") - F.col("st") * F.col("st") / n
    slope = F.when(var > 0, (F.col("sty") - F.col("st") * F.col("sy") / n) / var).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("st")) / n
    fitted = sums.select("country", "n", "last_month", slope.alias("slope"), intercept.alias("intercept"))
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    month = F.add_months(F.col("last_month"), F.col("horizon"))
    t_next = (F.year(month) * 12 + F.month(month)).cast("double")
    return steps.select("country", month.alias("forecast_month"), F.col("horizon").cast("int"),
                        (F.col("intercept") + F.col("slope") * t_next).alias("forecast_sales"),
                        F.col("slope").alias("monthly_trend"),
                        F.col("n").alias("history_months"))


def run_customer_segment_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means segments of buyers on quantity, sales and orders."""
    store = built_warehouse(spark, source_dir)
    return customer_segment_clusters(store.read("gold", "gold_fact_sales"),
                                     store.read("gold", "dim_customers"))


def run_monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of sales per country from a trend line."""
    store = built_warehouse(spark, source_dir)
    return monthly_sales_forecast(monthly_sales_by_country(store.read("gold", "gold_fact_sales"),
                                                           store.read("gold", "dim_customers")))
