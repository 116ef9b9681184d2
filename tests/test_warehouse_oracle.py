"""The warehouse jobs against reference SQL run in DuckDB, on the small and the odd tables."""

import pytest

from starforge.plans.warehouse import behaviour, behaviour_sql, build, checks, reports
from starforge.plans.warehouse import sql as ref
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "sales_margin_at_order_date": (behaviour.run_sales_margin_at_order_date,
                                   behaviour_sql.SALES_MARGIN_AT_ORDER_DATE_SQL),
    "products_bought_together": (behaviour.run_products_bought_together, behaviour_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_retention": (behaviour.run_customer_retention, behaviour_sql.CUSTOMER_RETENTION_SQL),
    "sales_metric_view": (behaviour.run_sales_metric_view, behaviour_sql.SALES_METRIC_VIEW_SQL),
    "quantity_by_country_natural_key": (behaviour.run_quantity_by_country_natural_key,
                                        behaviour_sql.QUANTITY_BY_COUNTRY_NATURAL_KEY_SQL),
    "silver_customers": (build.run_silver_customers, ref.SILVER_CUSTOMERS_SQL),
    "silver_products": (build.run_silver_products, ref.SILVER_PRODUCTS_SQL),
    "silver_sales": (build.run_silver_sales, ref.SILVER_SALES_SQL),
    "silver_demographics": (build.run_silver_demographics, ref.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (build.run_silver_locations, ref.SILVER_LOCATIONS_SQL),
    "silver_categories": (build.run_silver_categories, ref.SILVER_CATEGORIES_SQL),
    "dim_customers": (build.run_dim_customers, ref.DIM_CUSTOMERS_SQL),
    "dim_products": (build.run_dim_products, ref.DIM_PRODUCTS_SQL),
    "gold_fact_sales": (build.run_gold_fact_sales, ref.GOLD_FACT_SALES_SQL),
    "warehouse_bronze_load": (build.run_warehouse_bronze_load, ref.WAREHOUSE_BRONZE_LOAD_SQL),
    "warehouse_refresh": (build.run_warehouse_refresh, ref.WAREHOUSE_REFRESH_SQL),
    "sales_kpis": (reports.run_sales_kpis, ref.SALES_KPIS_SQL),
    "top_products": (reports.run_top_products, ref.TOP_PRODUCTS_SQL),
    "sales_by_country": (reports.run_sales_by_country, ref.SALES_BY_COUNTRY_SQL),
    "quantity_by_country": (reports.run_quantity_by_country, ref.QUANTITY_BY_COUNTRY_SQL),
    "customer_tiers": (reports.run_customer_tiers, ref.CUSTOMER_TIERS_SQL),
    "yearly_quantity": (reports.run_yearly_quantity, ref.YEARLY_QUANTITY_SQL),
    "sales_metric_by_day": (reports.run_sales_metric_by_day, ref.SALES_METRIC_BY_DAY_SQL),
    "monthly_sales_by_country": (reports.run_monthly_sales_by_country, ref.MONTHLY_SALES_BY_COUNTRY_SQL),
    "customer_lifetime_summary": (reports.run_customer_lifetime_summary,
                                  ref.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "shipping_lead_times": (reports.run_shipping_lead_times, ref.SHIPPING_LEAD_TIMES_SQL),
    "category_sales_by_line": (reports.run_category_sales_by_line, ref.CATEGORY_SALES_BY_LINE_SQL),
    "product_margin_by_category": (reports.run_product_margin_by_category,
                                   ref.PRODUCT_MARGIN_BY_CATEGORY_SQL),
    "customer_demographic_mix": (reports.run_customer_demographic_mix,
                                 ref.CUSTOMER_DEMOGRAPHIC_MIX_SQL),
    "sales_yoy_growth_by_country": (reports.run_sales_yoy_growth_by_country,
                                    ref.SALES_YOY_GROWTH_BY_COUNTRY_SQL),
    "daily_sales_anomalies": (reports.run_daily_sales_anomalies, ref.DAILY_SALES_ANOMALIES_SQL),
    "approx_top_products_by_lines": (reports.run_approx_top_products_by_lines,
                                     ref.APPROX_TOP_PRODUCTS_BY_LINES_SQL),
    "customer_key_violations": (checks.run_customer_key_violations, ref.CUSTOMER_KEY_VIOLATIONS_SQL),
    "untrimmed_names": (checks.run_untrimmed_names, ref.UNTRIMMED_NAMES_SQL),
    "customer_code_domain": (checks.run_customer_code_domain, ref.CUSTOMER_CODE_DOMAIN_SQL),
    "orphan_sales_lines": (checks.run_orphan_sales_lines, ref.ORPHAN_SALES_LINES_SQL),
    "sales_repair_audit": (checks.run_sales_repair_audit, ref.SALES_REPAIR_AUDIT_SQL),
    "dim_customer_fanout": (checks.run_dim_customer_fanout, ref.DIM_CUSTOMER_FANOUT_SQL),
    "product_number_conflicts": (checks.run_product_number_conflicts,
                                 ref.PRODUCT_NUMBER_CONFLICTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    src = data_dir(folder)
    assert_same(job(spark, src), duck(src), sql)


def test_a_large_order_is_compared_in_blocks(spark):
    lines = [("big", f"p{k}") for k in range(9)] + [("small", "p1"), ("small", "p2"), (None, "p1"), ("small", None)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    rows = {(r.product_a, r.product_b): r for r in behaviour.products_bought_together(sales, block=2).collect()}
    assert len(rows) == 36
    assert rows["p1", "p2"].orders_together == 2 and rows["p1", "p2"].lift == 1.0
    assert rows["p1", "p3"].confidence_ab == 0.5 and rows["p1", "p3"].confidence_ba == 1.0


def test_metric_view_knows_its_dimensions(spark):
    fact = spark.createDataFrame([(1.0, 2), (1.0, None)], "sales_amount double, quantity int")
    assert behaviour.sales_metric_view(fact, []).collect()[0].line_count == 2
    with pytest.raises(ValueError, match="order_year"):
        behaviour.sales_metric_view(fact, ["order_year"])
