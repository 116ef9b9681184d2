"""Emissions and order-feed jobs against reference SQL run in DuckDB."""

import pytest

from starforge.plans.emissions import reports as em
from starforge.plans.emissions import sql as em_sql
from starforge.plans.orders import reports as orders
from starforge.plans.orders import sql as orders_sql
from starforge.streaming import jobs as streaming
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "emissions_ingest": (em.run_emissions_ingest, em_sql.EMISSIONS_INGEST_SQL),
    "emissions_by_location": (em.run_emissions_by_location, em_sql.EMISSIONS_BY_LOCATION_SQL),
    "emissions_per_person": (em.run_emissions_per_person, em_sql.EMISSIONS_PER_PERSON_SQL),
    "emissions_per_person_top10": (em.run_emissions_per_person_top10,
                                   em_sql.EMISSIONS_PER_PERSON_TOP10_SQL),
    "emissions_by_state": (em.run_emissions_by_state, em_sql.EMISSIONS_BY_STATE_SQL),
    "emissions_top_states": (em.run_emissions_top_states, em_sql.EMISSIONS_TOP_STATES_SQL),
    "emissions_top_share": (em.run_emissions_top_share, em_sql.EMISSIONS_TOP_SHARE_SQL),
    "emissions_top_counties": (em.run_emissions_top_counties, em_sql.EMISSIONS_TOP_COUNTIES_SQL),
    "emissions_county_bar": (em.run_emissions_county_bar, em_sql.EMISSIONS_COUNTY_BAR_SQL),
    "emissions_state_per_capita": (em.run_emissions_state_per_capita,
                                   em_sql.EMISSIONS_STATE_PER_CAPITA_SQL),
    "emissions_concentration_curve": (em.run_emissions_concentration_curve,
                                      em_sql.EMISSIONS_CONCENTRATION_CURVE_SQL),
    "emissions_grid_cells": (em.run_emissions_grid_cells, em_sql.EMISSIONS_GRID_CELLS_SQL),
    "emissions_population_regression": (em.run_emissions_population_regression,
                                        em_sql.EMISSIONS_POPULATION_REGRESSION_SQL),
    "incremental_bronze": (orders.run_incremental_bronze, orders_sql.INCREMENTAL_BRONZE_SQL),
    "incremental_silver": (orders.run_incremental_silver, orders_sql.INCREMENTAL_SILVER_SQL),
    "fact_key_profile": (orders.run_fact_key_profile, orders_sql.FACT_KEY_PROFILE_SQL),
    "fact_duplicate_orders": (orders.run_fact_duplicate_orders, orders_sql.FACT_DUPLICATE_ORDERS_SQL),
    "orders_skipped_by_mark": (orders.run_orders_skipped_by_mark,
                               orders_sql.ORDERS_SKIPPED_BY_MARK_SQL),
    "category_list_price_silver": (orders.run_category_list_price_silver,
                                   orders_sql.CATEGORY_LIST_PRICE_SILVER_SQL),
    "region_segment_net_sales": (orders.run_region_segment_net_sales,
                                 orders_sql.REGION_SEGMENT_NET_SALES_SQL),
    "top_cities_per_region": (orders.run_top_cities_per_region, orders_sql.TOP_CITIES_PER_REGION_SQL),
    "discount_band_summary": (orders.run_discount_band_summary, orders_sql.DISCOUNT_BAND_SUMMARY_SQL),
    "daily_net_sales_rolling": (orders.run_daily_net_sales_rolling,
                                orders_sql.DAILY_NET_SALES_ROLLING_SQL),
    "landing_file_audit": (orders.run_landing_file_audit, orders_sql.LANDING_FILE_AUDIT_SQL),
    "order_feed_validation": (orders.run_order_feed_validation, orders_sql.ORDER_FEED_VALIDATION_SQL),
    "order_feed_upsert_stream": (streaming.run_order_feed_upsert_stream,
                                 orders_sql.ORDER_FEED_UPSERT_STREAM_SQL),
    "streaming_daily_net_sales": (streaming.run_streaming_daily_net_sales,
                                  orders_sql.STREAMING_DAILY_NET_SALES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    src = data_dir(folder)
    assert_same(job(spark, src), duck(src), sql)
