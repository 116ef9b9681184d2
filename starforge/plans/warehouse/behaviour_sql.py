"""Reference SQL (DuckDB dialect) of the reports in ``behaviour``."""

from starforge.plans.warehouse.sql import SILVER, STAR

SALES_MARGIN_AT_ORDER_DATE_SQL = SILVER + """
, lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales)
SELECT any_value(sls_ord_num) AS order_number, any_value(sls_prd_key) AS product_number,
       any_value(sls_order_dt) AS order_date, max(version).prd_id AS product_id, any_value(sls_sales) AS sales_amount,
       any_value(sls_quantity) AS quantity, max(version).prd_cost AS cost,
       any_value(sls_sales) - any_value(sls_quantity) * max(version).prd_cost AS margin
FROM (SELECT l.*, CASE WHEN p.prd_id IS NOT NULL THEN
               {'prd_start_dt': p.prd_start_dt, 'prd_id': p.prd_id, 'prd_cost': p.prd_cost} END AS version
      FROM lines l LEFT JOIN silver_products p
        ON p.prd_key = l.sls_prd_key AND p.prd_start_dt <= l.sls_order_dt
       AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= l.sls_order_dt)) AS matched
GROUP BY line"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
                 WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
     holding AS (SELECT p, count(*) AS n FROM baskets GROUP BY p),
     pairs AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together
               FROM baskets x JOIN baskets y ON x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / a.n AS confidence_ab,
       orders_together / b.n AS confidence_ba,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN holding a ON product_a = a.p JOIN holding b ON product_b = b.p"""

CUSTOMER_RETENTION_SQL = STAR + """
, active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
             FROM gold_fact_sales JOIN dim_customers USING (customer_key) WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""

SALES_METRIC_VIEW_SQL = STAR + """
SELECT sales_amount, quantity, price, count(*) AS line_count FROM gold_fact_sales GROUP BY ALL"""

QUANTITY_BY_COUNTRY_NATURAL_KEY_SQL = STAR + """
, drifted AS (SELECT country, CAST(sum(quantity) AS BIGINT) AS total_quantity
              FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_id GROUP BY country),
keyed AS (SELECT country, CAST(sum(quantity) AS BIGINT) AS key_quantity
          FROM gold_fact_sales JOIN dim_customers USING (customer_key) GROUP BY country)
SELECT coalesce(d.country, k.country) AS country, total_quantity, key_quantity,
       coalesce(total_quantity, 0) - coalesce(key_quantity, 0) AS drift
FROM drifted d FULL JOIN keyed k ON d.country IS NOT DISTINCT FROM k.country"""
