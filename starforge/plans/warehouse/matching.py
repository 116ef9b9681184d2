"""Values that probably mean the same: accounts of one person and spellings of one country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.spelling import near_texts
from starforge.plans.warehouse.build import COUNTRY_SYNONYMS, built_warehouse

NAME_EDITS = 2


def match_accounts(accounts: DataFrame, edits: int = NAME_EDITS) -> DataFrame:
    """Pairs of accounts with one birth date and full names at most ``edits`` apart, in any letter case.

    ``accounts`` has account (unique), birthdate, first_name and last_name.  Accounts that lack any of them, or
    have an empty name, match nobody.
    """
    named = accounts.where(F.col("birthdate").isNotNull() & (F.col("first_name") != "") & (F.col("last_name") != ""))
    full = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    pairs = near_texts(named.withColumn("name", full), "account", "name", lambda length: F.lit(edits), ["birthdate"])
    return pairs.join(named.select(F.col("account").alias("one"), "birthdate"), "one").select(
        F.least("one", "other").alias("account_a"), F.greatest("one", "other").alias("account_b"), "birthdate", "edits")


def country_spelling_candidates(locations: DataFrame) -> DataFrame:
    """The country that each spelling left by the cleansing probably means, for a person to confirm.

    A spelling is compared with the known ones and with all that stand on more rows; one edit is allowed
    for every five characters.
    """
    values = (locations.where(F.col("CNTRY") != "Unknown").groupBy(F.col("CNTRY").alias("country"))
              .agg(F.count("*").alias("location_rows")))
    meanings = [(spelling, country) for country, spellings in COUNTRY_SYNONYMS.items()
                for spelling in {*spellings, country}]
    known = locations.sparkSession.createDataFrame(meanings, "spelling string, meaning string")
    # Known spellings rank before all others, as None is the smallest number of rows here.
    entries = values.select(F.col("country").alias("spelling"), F.col("country").alias("meaning"),
                            "location_rows").unionByName(known.withColumn("location_rows", F.lit(None).cast("long")))
    entries = entries.withColumn("id", F.struct("spelling", F.col("location_rows").isNull().alias("known"),
                                                "location_rows", "meaning"))
    pairs = near_texts(entries.withColumn("lower", F.lower("spelling")), "id", "lower",
                       lambda length: F.floor(length / 5))
    both = pairs.unionByName(pairs.select(F.col("other").alias("one"), F.col("one").alias("other"), "edits"))
    rows, others = F.col("one.location_rows"), F.col("other.location_rows")
    better = F.col("other.known") | (others > rows) | ((others == rows) & (F.col("other.spelling") < F.col("one.spelling")))
    best = both.where(~F.col("one.known") & better & ~F.col("one.spelling").isin(*COUNTRY_SYNONYMS)).groupBy(
        F.col("one.spelling").alias("country")).agg(F.min(F.struct(
            "edits", (~F.col("other.known")).alias("learned"), (-others).alias("rows"),
            F.col("other.spelling").alias("spelling"), F.col("other.meaning").alias("meaning"))).alias("best"))
    return values.join(best, "country", "left").select(
        "country", "location_rows", F.col("best.meaning").alias("proposed_country"), F.col("best.edits").alias("edits"))


def run_country_spelling_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of countries that the cleansing passes through, with the country they may mean."""
    return country_spelling_candidates(built_warehouse(spark, source_dir).read("silver", "silver_locations"))
