"""Reference SQL (DuckDB dialect) stating what each warehouse query returns.

The statements read the raw feeds as tables named after them and rebuild
the silver and gold layers as common table expressions.  The test suite runs
them in DuckDB and compares the results with the Spark jobs.
"""

RUN_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def _int_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CTES = f"""
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'Unknown' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
              ELSE 'Unknown' END AS cst_gndr,
         cst_create_date, {RUN_TIME} AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
               cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) AS ranked
  WHERE rn = 1),
silver_products AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Tour' ELSE 'Unknown' END AS prd_line,
         prd_start_dt, next_end AS prd_end_dt, {RUN_TIME} AS dwh_create_date
  FROM (SELECT *, CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY
               prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
               prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
               - INTERVAL 1 DAY AS DATE) AS next_end
        FROM crm_prd_info WHERE prd_id IS NOT NULL) AS versions),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales / NULLIF(sls_quantity, 0)
              ELSE sls_price END AS sls_price,
         {RUN_TIME} AS dwh_create_date
  FROM crm_sales_details),
silver_demographics AS (
  SELECT CASE WHEN CID LIKE 'NAS%' THEN substring(CID, 4) ELSE CID END AS CID,
         CASE WHEN BDATE <= DATE '2025-01-01' THEN BDATE END AS BDATE,
         CASE WHEN upper(trim(GEN, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(GEN, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'Unknown' END AS GEN,
         {RUN_TIME} AS dwh_create_date
  FROM erp_cust_az12),
silver_locations AS (
  SELECT replace(CID, '-', '') AS CID,
         CASE WHEN trim(CNTRY, ' ') = 'DE' THEN 'Germany'
              WHEN trim(CNTRY, ' ') IN ('US', 'USA') THEN 'United States'
              WHEN CNTRY IS NULL OR trim(CNTRY, ' ') = '' THEN 'Unknown'
              ELSE trim(CNTRY, ' ') END AS CNTRY,
         {RUN_TIME} AS dwh_create_date
  FROM erp_loc_a101),
silver_categories AS (
  SELECT ID, CAT, SUBCAT, MAINTENANCE, {RUN_TIME} AS dwh_create_date FROM erp_px_cat_g1v2)"""

GOLD_CTES = """
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
           create_date ASC NULLS FIRST) AS customer_key, *
  FROM (SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
               c.cst_lastname AS last_name, l.CNTRY AS country, c.cst_marital_status AS marital_status,
               coalesce(nullif(c.cst_gndr, 'Unknown'), d.GEN, 'Unknown') AS gender,
               d.BDATE AS birthdate, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON c.cst_key = d.CID
        LEFT JOIN silver_locations l ON c.cst_key = l.CID) AS merged),
dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
           product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
           category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
           cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS product_key, *
  FROM (SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
               p.cat_id AS category_id, c.CAT AS category, c.SUBCAT AS subcategory,
               c.MAINTENANCE AS maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
               p.prd_start_dt AS start_date
        FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.ID
        WHERE p.prd_end_dt IS NULL) AS current_versions),
gold_fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)"""

STAR = f"WITH {SILVER_CTES},{GOLD_CTES}\n"
SILVER = f"WITH {SILVER_CTES}\n"

SILVER_CUSTOMERS_SQL = SILVER + "SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = SILVER + "SELECT * FROM silver_products"
SILVER_SALES_SQL = SILVER + "SELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS_SQL = SILVER + "SELECT * FROM silver_demographics"
SILVER_LOCATIONS_SQL = SILVER + "SELECT * FROM silver_locations"
SILVER_CATEGORIES_SQL = SILVER + "SELECT * FROM silver_categories"
DIM_CUSTOMERS_SQL = STAR + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = STAR + "SELECT * FROM dim_products"
GOLD_FACT_SALES_SQL = STAR + "SELECT * FROM gold_fact_sales"

WAREHOUSE_BRONZE_LOAD_SQL = """
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2"""

WAREHOUSE_REFRESH_SQL = STAR + """
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS row_count
UNION ALL SELECT 'bronze', 'crm_prd_info', (SELECT count(*) FROM crm_prd_info)
UNION ALL SELECT 'bronze', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
UNION ALL SELECT 'bronze', 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12)
UNION ALL SELECT 'bronze', 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101)
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2)
UNION ALL SELECT 'silver', 'silver_customers', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'silver_products', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'silver_sales', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver', 'silver_demographics', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver', 'silver_locations', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver', 'silver_categories', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'gold', 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold', 'gold_fact_sales', (SELECT count(*) FROM gold_fact_sales)"""

SALES_KPIS_SQL = STAR + """
SELECT count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_qty
FROM gold_fact_sales"""

TOP_PRODUCTS_SQL = STAR + """
SELECT p.product_name, sum(f.sales_amount) AS total_sales
FROM gold_fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY total_sales DESC NULLS LAST, p.product_name ASC NULLS FIRST
LIMIT 10"""

SALES_BY_COUNTRY_SQL = STAR + """
SELECT c.country, count(DISTINCT c.customer_id) AS total_customers,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, sum(f.sales_amount) AS total_sales,
       count(f.order_number) AS number_of_orders
FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country"""

QUANTITY_BY_COUNTRY_SQL = STAR + """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_quantity DESC NULLS LAST"""

CUSTOMER_TIERS_SQL = STAR + """
SELECT customer_number, total_qty,
       CASE WHEN total_qty > 40 THEN 'Tier-1' WHEN total_qty >= 20 THEN 'Tier-2'
            WHEN total_qty < 20 THEN 'Tier-3' END AS cust_tier
FROM (SELECT c.customer_number, CAST(sum(f.quantity) AS BIGINT) AS total_qty
      FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
      GROUP BY c.customer_number) AS totals"""

YEARLY_QUANTITY_SQL = STAR + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY year(order_date)"""

SALES_METRIC_BY_DAY_SQL = STAR + """
SELECT order_date, count(*) AS line_count, sum(sales_amount) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM gold_fact_sales GROUP BY order_date"""

MONTHLY_SALES_BY_COUNTRY_SQL = STAR + """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, c.country,
       count(DISTINCT f.order_number) AS orders, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, sum(f.sales_amount) AS total_sales
FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2"""

CUSTOMER_LIFETIME_SUMMARY_SQL = STAR + """
SELECT c.customer_id, min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       count(DISTINCT f.order_number) AS orders, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, sum(f.sales_amount) AS total_sales
FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id"""

SHIPPING_LEAD_TIMES_SQL = SILVER + """
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_lead_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_lead_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1"""

CATEGORY_SALES_BY_LINE_SQL = STAR + """
SELECT p.category, p.subcategory, p.product_line, count(*) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, sum(f.sales_amount) AS total_sales,
       count(DISTINCT f.product_key) AS distinct_products
FROM gold_fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2, 3"""

PRODUCT_MARGIN_BY_CATEGORY_SQL = STAR + """
SELECT category, total_sales, total_cost, total_sales - total_cost AS margin,
       (total_sales - total_cost) / NULLIF(total_sales, 0) * 100 AS margin_pct
FROM (SELECT p.category, sum(f.sales_amount) AS total_sales, sum(f.quantity * p.cost) AS total_cost
      FROM gold_fact_sales f JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND p.cost IS NOT NULL
      GROUP BY p.category) AS totals"""

CUSTOMER_DEMOGRAPHIC_MIX_SQL = STAR + """
SELECT CASE WHEN birthdate IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       gender, count(*) AS customers
FROM (SELECT birthdate, gender, date_sub('year', birthdate, DATE '2025-01-01') AS age
      FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_key) AS rn
            FROM dim_customers) AS r WHERE rn = 1) AS first_rows
GROUP BY 1, 2"""

SALES_YOY_GROWTH_BY_COUNTRY_SQL = STAR + """
, yearly AS (
  SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, sum(f.sales_amount) AS total_sales
  FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.country, y.order_year, y.total_sales, p.total_sales AS prev_year_sales,
       (y.total_sales - p.total_sales) / NULLIF(p.total_sales, 0) * 100 AS growth_pct
FROM yearly y LEFT JOIN yearly p
  ON y.country IS NOT DISTINCT FROM p.country AND p.order_year = y.order_year - 1"""

DAILY_SALES_ANOMALIES_SQL = STAR + """
, daily AS (
  SELECT order_date, sum(sales_amount) AS total_sales FROM gold_fact_sales
  GROUP BY order_date HAVING order_date IS NOT NULL AND sum(sales_amount) IS NOT NULL),
stats AS (
  SELECT d.order_date, d.total_sales, avg(p.total_sales) AS m, stddev_pop(p.total_sales) AS s,
         count(p.total_sales) AS n
  FROM daily d JOIN daily p ON p.order_date BETWEEN d.order_date - 28 AND d.order_date - 1
  GROUP BY d.order_date, d.total_sales)
SELECT order_date, total_sales, m AS trailing_mean, s AS trailing_std, (total_sales - m) / s AS z_score
FROM stats WHERE n >= 20 AND s > 0 AND abs(total_sales - m) > 3 * s"""

APPROX_SALES_KPIS_SQL = STAR + """
SELECT count(DISTINCT order_number) AS approx_total_orders, sum(sales_amount) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_qty
FROM gold_fact_sales"""

APPROX_DISTINCT_CUSTOMERS_BY_COUNTRY_SQL = STAR + """
SELECT c.country, count(DISTINCT c.customer_id) AS approx_customers,
       count(f.order_number) AS number_of_orders
FROM gold_fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country"""

APPROX_TOP_PRODUCTS_BY_LINES_SQL = """
SELECT sls_prd_key, count(*) AS line_count FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL GROUP BY sls_prd_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)"""

CUSTOMER_KEY_VIOLATIONS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL"""

UNTRIMMED_NAMES_SQL = """
SELECT cst_id, cst_key, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
WHERE cst_firstname <> trim(cst_firstname, ' ')
UNION ALL
SELECT cst_id, cst_key, 'cst_lastname', cst_lastname FROM crm_cust_info
WHERE cst_lastname <> trim(cst_lastname, ' ')"""

CUSTOMER_CODE_DOMAIN_SQL = SILVER + """
SELECT cst_gndr, cst_marital_status, count(*) AS customer_count FROM silver_customers GROUP BY 1, 2"""

ORPHAN_SALES_LINES_SQL = STAR + """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_cust_id,
       CASE WHEN p.product_key IS NULL AND c.customer_key IS NULL THEN 'both'
            WHEN p.product_key IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
WHERE p.product_key IS NULL OR c.customer_key IS NULL"""

SALES_REPAIR_AUDIT_SQL = f"""
WITH paired AS (
  SELECT sls_order_dt AS raw_order, sls_ship_dt AS raw_ship, sls_due_dt AS raw_due,
         sls_sales AS raw_sales, sls_price AS raw_price,
         {_int_date('sls_order_dt')} AS new_order,
         {_int_date('sls_ship_dt')} AS new_ship,
         {_int_date('sls_due_dt')} AS new_due,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS new_sales,
         CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales / NULLIF(sls_quantity, 0)
              ELSE sls_price END AS new_price
  FROM crm_sales_details)
SELECT 'order_date_nulled' AS rule, count(*) FILTER (WHERE raw_order IS NOT NULL AND new_order IS NULL) AS line_count FROM paired
UNION ALL SELECT 'ship_date_nulled', count(*) FILTER (WHERE raw_ship IS NOT NULL AND new_ship IS NULL) FROM paired
UNION ALL SELECT 'due_date_nulled', count(*) FILTER (WHERE raw_due IS NOT NULL AND new_due IS NULL) FROM paired
UNION ALL SELECT 'amount_replaced', count(*) FILTER (WHERE new_sales IS NOT NULL AND new_sales IS DISTINCT FROM raw_sales) FROM paired
UNION ALL SELECT 'amount_missing', count(*) FILTER (WHERE new_sales IS NULL) FROM paired
UNION ALL SELECT 'price_replaced', count(*) FILTER (WHERE new_price IS NOT NULL AND new_price IS DISTINCT FROM raw_price) FROM paired
UNION ALL SELECT 'price_missing', count(*) FILTER (WHERE new_price IS NULL) FROM paired"""

DIM_CUSTOMER_FANOUT_SQL = STAR + """
SELECT customer_id, min(customer_number) AS customer_number, count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1"""

PRODUCT_NUMBER_CONFLICTS_SQL = STAR + """
SELECT product_number, count(*) AS row_count,
       array_to_string(list_sort(list_distinct(list(category_id))), ',') AS category_ids
FROM dim_products GROUP BY product_number HAVING count(*) > 1"""
