"""County greenhouse-gas emissions reports.

The feed keeps population and emissions as text with thousands separators;
every report parses them with the same rule, so an unreadable value is NULL
everywhere.  State rankings work on per-state totals (one row per state), so
the only sorts over all rows are the top-k reports, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import parse_grouped_number, ratio
from starforge.session import new_run_folder
from starforge.sources import TableStore, read_feed

log = logging.getLogger("starforge")

EMISSIONS_TEXT = "ghg_emissions_mtons_co2e"


def parse_emissions(raw: DataFrame) -> DataFrame:
    """Every row as read plus ``population_value`` and ``emissions_value`` as numbers."""
    return raw.select("*",
                      parse_grouped_number("population").alias("population_value"),
                      parse_grouped_number(EMISSIONS_TEXT).alias("emissions_value"))


def emissions_by_location(raw: DataFrame) -> DataFrame:
    """Map points: coordinates with the raw emissions text."""
    return raw.select("latitude", "longitude", F.col(EMISSIONS_TEXT).alias("emissions"))


def emissions_per_person(parsed: DataFrame) -> DataFrame:
    """Emissions per inhabitant for every county row, highest first."""
    return (parsed.select("county_state_name", "population",
                          ratio("emissions_value", "population_value").alias("emissions_per_person"))
            .orderBy(F.col("emissions_per_person").desc_nulls_last()))


def emissions_per_person_top(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` county rows with the highest emissions per inhabitant."""
    return (emissions_per_person(parsed)
            .orderBy(F.col("emissions_per_person").desc_nulls_last(),
                     F.col("county_state_name").asc_nulls_first(),
                     F.col("population").asc_nulls_first())
            .limit(k))


def emissions_by_state(parsed: DataFrame) -> DataFrame:
    """Total emissions per state as stored, largest first."""
    return (parsed.groupBy("state_abbr").agg(F.sum("emissions_value").alias("total_emissions"))
            .orderBy(F.col("total_emissions").desc_nulls_last()))


def emissions_top_states(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the largest totals (the dashboard pie)."""
    return (emissions_by_state(parsed)
            .orderBy(F.col("total_emissions").desc_nulls_last(),
                     F.col("state_abbr").asc_nulls_first())
            .limit(k))


def emissions_top_share(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Percent of all emissions produced by the ``k`` highest-emitting states."""
    states = parsed.groupBy("state_abbr").agg(F.sum("emissions_value").alias("total_emissions"))
    # One row per state, so ranking them in a single window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("total_emissions").desc_nulls_last(),
                                              F.col("state_abbr").asc_nulls_first()))
    ranked = states.withColumn("__rank", rank)
    return ranked.agg(ratio(F.sum(F.when(F.col("__rank") <= k, F.col("total_emissions"))),
                            F.sum("total_emissions"), 100.0).alias("top10_pct"))


def emissions_top_counties(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` county rows with the largest emissions, no grouping."""
    return (parsed.select("county_state_name", "population",
                          F.col("emissions_value").alias("total_emissions"))
            .orderBy(F.col("total_emissions").desc_nulls_last(),
                     F.col("county_state_name").asc_nulls_first(),
                     F.col("population").asc_nulls_first())
            .limit(k))


def emissions_county_bar(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The top county rows re-summed by name after the cut, as the dashboard bar shows them."""
    return (emissions_top_counties(parsed, k).groupBy("county_state_name")
            .agg(F.sum("total_emissions").alias("total_emissions")))


def emissions_state_per_capita(parsed: DataFrame) -> DataFrame:
    """Per state: summed population and emissions over rows where both parse, and their ratio."""
    both = parsed.where(F.col("population_value").isNotNull() & F.col("emissions_value").isNotNull())
    totals = both.groupBy("state_abbr").agg(F.sum("population_value").alias("total_population"),
                                            F.sum("emissions_value").alias("total_emissions"))
    return totals.withColumn("emissions_per_person",
                             ratio("total_emissions", "total_population"))


def emissions_concentration_curve(parsed: DataFrame) -> DataFrame:
    """Cumulative percent of all emissions by state rank.

    The ranking runs over per-state totals, one row per state, so the window
    without a partition key sorts only a few dozen rows.
    """
    states = (parsed.groupBy("state_abbr").agg(F.sum("emissions_value").alias("total_emissions"))
              .where(F.col("total_emissions").isNotNull()))
    order = Window.orderBy(F.col("total_emissions").desc(), F.col("state_abbr").asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return states.select(
        F.row_number().over(order).alias("state_rank"), "state_abbr", "total_emissions",
        ratio(F.sum("total_emissions").over(running),
              F.sum("total_emissions").over(everything), 100.0).alias("cumulative_pct"))


def emissions_grid_cells(parsed: DataFrame) -> DataFrame:
    """County rows binned into one-degree cells: rows, emissions and population per cell."""
    located = parsed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                           F.floor("longitude").cast("int").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("county_rows"),
        F.sum("emissions_value").alias("total_emissions"),
        F.sum("population_value").alias("total_population"))


def emissions_population_regression(parsed: DataFrame) -> DataFrame:
    """Least squares fit of ln(emissions) on ln(population): the emissions elasticity.

    All sums are taken around the mean and combine map-side in one aggregation.  Fewer than two rows, or
    equal populations, have no line.
    """
    kept = parsed.where((F.col("population_value") > 0) & (F.col("emissions_value") > 0))
    x, y = F.ln("population_value"), F.ln("emissions_value")
    s = kept.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"), F.var_pop(x).alias("sxx"),
                 F.covar_pop(x, y).alias("sxy"), F.var_pop(y).alias("syy"), (F.min(x) < F.max(x)).alias("spread"),
                 (F.min(y) < F.max(y)).alias("rises"))
    slope = F.when(F.col("spread"), F.col("sxy") / F.col("sxx"))
    intercept = F.col("my") - slope * F.col("mx")
    r2 = F.when(F.col("spread"), F.when(F.col("rises"), slope * F.col("sxy") / F.col("syy")).otherwise(F.lit(1.0)))
    return s.select("n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def ingest_emissions(spark: SparkSession, source_dir: str, store: TableStore) -> tuple[DataFrame, int, int]:
    """Write the typed emissions table; return it, its row count and the rows that failed to parse.

    A row fails when a population or emissions text is present but unreadable;
    the count is taken while the table is written.
    """
    parsed = parse_emissions(read_feed(spark, source_dir, "emissions_data"))
    failed = ((F.col("population").isNotNull() & F.col("population_value").isNull())
              | (F.col(EMISSIONS_TEXT).isNotNull() & F.col("emissions_value").isNull()))
    obs = Observation(f"emissions-parse-{uuid.uuid4().hex[:8]}")
    rows = store.replace(parsed.observe(obs, F.count(F.when(failed, 1)).alias("failed")),
                         "silver", "emissions")
    return store.read("silver", "emissions"), rows, int(obs.get["failed"])


# ---------------------------------------------------------------- runnable jobs

def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_emissions(read_feed(spark, source_dir, "emissions_data"))


def run_emissions_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The county table with parsed population and emissions."""
    store = TableStore(spark, new_run_folder(spark, "emissions"), prefix="emissions")
    store.ensure_databases(["silver"])
    table, rows, failures = ingest_emissions(spark, source_dir, store)
    log.info("emissions: %d rows loaded, %d rows with numbers that failed to parse", rows, failures)
    return table


def run_emissions_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates with the raw emissions text."""
    return emissions_by_location(read_feed(spark, source_dir, "emissions_data"))


def run_emissions_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emissions per inhabitant per county row."""
    return emissions_per_person(_parsed(spark, source_dir))


def run_emissions_per_person_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emissions per inhabitant per county row."""
    return emissions_per_person_top(_parsed(spark, source_dir), 10)


def run_emissions_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total emissions per state; the ten largest."""
    return emissions_by_state(_parsed(spark, source_dir))


def run_emissions_top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total emissions per state; the ten largest."""
    return emissions_top_states(_parsed(spark, source_dir), 10)


def run_emissions_top_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of all emissions from the ten largest states."""
    return emissions_top_share(_parsed(spark, source_dir), 10)


def run_emissions_top_counties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest county rows; re-summed by name."""
    return emissions_top_counties(_parsed(spark, source_dir), 10)


def run_emissions_county_bar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest county rows; re-summed by name."""
    return emissions_county_bar(_parsed(spark, source_dir), 10)


def run_emissions_state_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-state totals and emissions per inhabitant."""
    return emissions_state_per_capita(_parsed(spark, source_dir))


def run_emissions_concentration_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative share by state rank."""
    return emissions_concentration_curve(_parsed(spark, source_dir))


def run_emissions_grid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, emissions and population per one-degree cell."""
    return emissions_grid_cells(_parsed(spark, source_dir))


def run_emissions_population_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-log least squares fit of emissions on population."""
    return emissions_population_regression(_parsed(spark, source_dir))
