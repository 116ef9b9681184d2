"""Reference SQL (DuckDB dialect) for the order-feed queries.

Loading batch after batch with strict date marks has a closed form: a feed
row is loaded in its landing month exactly when its order date is after the
largest order date of every earlier landing month.  The statements below use
it to state the bronze, silver and fact contents without replaying batches.
Queries that depend on the type-2 dimension's history have no entry here;
the tests check them against a step-by-step replay instead.
"""

LOADED = """
WITH feed AS (
  SELECT *, CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS batch_month
  FROM order_feed),
clock AS (
  SELECT batch_month, max(landed_at) AS now, max(OrderDate) AS max_date FROM feed GROUP BY 1),
marks AS (
  SELECT batch_month, now, max(max_date) OVER (ORDER BY batch_month
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM clock),
bronze AS (
  SELECT f.OrderId, f.OrderDate, f.ShipMode, f.Segment, f.Country, f.City, f.State, f.PostalCode,
         f.Region, f.Category, f.SubCategory, f.ProductId, f.CostPrice, f.ListPrice, f.Quantity,
         f.DiscountPercent, m.now AS loaded_at, f.batch_month
  FROM feed f JOIN marks m USING (batch_month)
  WHERE f.OrderDate IS NOT NULL AND (m.mark IS NULL OR f.OrderDate > m.mark)),
silver AS (
  SELECT * EXCLUDE (batch_month), ListPrice * Quantity AS Total_Sales,
         ListPrice * Quantity * (1 - DiscountPercent / 100) AS Final_Price, loaded_at AS processed_date
  FROM bronze)
"""

INCREMENTAL_BRONZE_SQL = LOADED + "SELECT * EXCLUDE (batch_month) FROM bronze"
INCREMENTAL_SILVER_SQL = LOADED + "SELECT * FROM silver"

FACT_KEY_PROFILE_SQL = LOADED + """
SELECT count(*) AS total_records, count(DISTINCT OrderId) AS distinct_orders,
       count(OrderId) AS non_null_orders FROM silver"""

FACT_DUPLICATE_ORDERS_SQL = LOADED + """
SELECT CAST(OrderId AS VARCHAR) AS OrderId, count(*) AS order_count FROM silver
GROUP BY 1 HAVING count(*) > 1"""

ORDERS_SKIPPED_BY_MARK_SQL = LOADED + """
SELECT f.OrderId, f.OrderDate, f.source_file, f.batch_month, m.mark,
       CASE WHEN f.OrderDate IS NULL THEN 'null_date' ELSE 'not_after_mark' END AS reason
FROM feed f JOIN marks m USING (batch_month)
WHERE f.OrderDate IS NULL OR f.OrderDate <= m.mark"""

CATEGORY_LIST_PRICE_SILVER_SQL = LOADED + """
SELECT Category, round(sum(ListPrice)) AS Final FROM silver GROUP BY Category
ORDER BY Category ASC NULLS FIRST"""

REGION_SEGMENT_NET_SALES_SQL = LOADED + """
SELECT Region, Segment, CAST(year(OrderDate) AS INTEGER) AS order_year,
       count(DISTINCT OrderId) AS orders, count(*) AS row_count, sum(Total_Sales) AS gross_sales,
       sum(Final_Price) AS net_sales, avg(DiscountPercent) AS avg_discount
FROM silver GROUP BY 1, 2, 3"""

TOP_CITIES_PER_REGION_SQL = LOADED + """
SELECT Region, CAST(city_rank AS INTEGER) AS city_rank, City, net_sales
FROM (SELECT Region, City, net_sales, row_number() OVER (PARTITION BY Region
             ORDER BY net_sales DESC NULLS LAST, City ASC NULLS FIRST) AS city_rank
      FROM (SELECT Region, City, sum(Final_Price) AS net_sales FROM silver GROUP BY 1, 2) AS c) AS r
WHERE city_rank <= 5"""

DISCOUNT_BAND_SUMMARY_SQL = LOADED + """
SELECT CASE WHEN DiscountPercent IS NULL THEN 'missing'
            WHEN DiscountPercent < 0 OR DiscountPercent > 100 THEN 'invalid'
            WHEN DiscountPercent = 0 THEN 'none' WHEN DiscountPercent <= 10 THEN '0-10'
            WHEN DiscountPercent <= 20 THEN '10-20' WHEN DiscountPercent <= 30 THEN '20-30'
            WHEN DiscountPercent <= 50 THEN '30-50' ELSE '50-100' END AS discount_band,
       count(*) AS row_count, sum(Total_Sales) AS gross_sales, sum(Final_Price) AS net_sales,
       sum(Total_Sales - Final_Price) AS discount_value
FROM silver GROUP BY 1"""

DAILY_NET_SALES_ROLLING_SQL = LOADED + """
, daily AS (SELECT OrderDate, sum(Final_Price) AS net_sales FROM silver GROUP BY OrderDate)
SELECT d.OrderDate, d.net_sales, sum(p.net_sales) AS rolling_7d
FROM daily d JOIN daily p ON p.OrderDate BETWEEN d.OrderDate - 6 AND d.OrderDate
GROUP BY d.OrderDate, d.net_sales"""

LANDING_FILE_AUDIT_SQL = """
SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count,
       count(DISTINCT OrderId) AS distinct_orders,
       count(*) FILTER (WHERE OrderDate IS NULL) AS null_dates,
       count(*) FILTER (WHERE OrderDate < CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - 1) AS late_rows,
       min(OrderDate) AS min_order_date, max(OrderDate) AS max_order_date
FROM order_feed GROUP BY source_file"""

ORDER_FEED_VALIDATION_SQL = """
SELECT OrderId, source_file, landed_at, reason FROM (
  SELECT *, CASE WHEN OrderId IS NULL THEN 'missing_order_id'
                 WHEN OrderDate IS NULL THEN 'missing_order_date'
                 WHEN ProductId IS NULL THEN 'missing_product_id'
                 WHEN Quantity IS NULL OR Quantity < 1 THEN 'bad_quantity'
                 WHEN DiscountPercent IS NOT NULL AND (DiscountPercent < 0 OR DiscountPercent > 100)
                   THEN 'bad_discount'
                 WHEN ListPrice IS NULL OR ListPrice < 0 OR CostPrice IS NULL OR CostPrice < 0
                   THEN 'bad_price' END AS reason
  FROM order_feed) AS checked
WHERE reason IS NOT NULL"""

ORDER_FEED_UPSERT_STREAM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderId ORDER BY landed_at DESC NULLS LAST,
         source_file DESC NULLS LAST, OrderDate ASC NULLS FIRST, ShipMode ASC NULLS FIRST,
         Segment ASC NULLS FIRST, Country ASC NULLS FIRST, City ASC NULLS FIRST,
         State ASC NULLS FIRST, PostalCode ASC NULLS FIRST, Region ASC NULLS FIRST,
         Category ASC NULLS FIRST, SubCategory ASC NULLS FIRST, ProductId ASC NULLS FIRST,
         CostPrice ASC NULLS FIRST, ListPrice ASC NULLS FIRST, Quantity ASC NULLS FIRST,
         DiscountPercent ASC NULLS FIRST) AS rn
  FROM order_feed WHERE OrderId IS NOT NULL) AS ranked
WHERE rn = 1"""

STREAMING_DAILY_NET_SALES_SQL = """
SELECT OrderDate, Region, count(*) AS row_count, sum(ListPrice * Quantity) AS gross_sales,
       sum(ListPrice * Quantity * (1 - DiscountPercent / 100)) AS net_sales
FROM order_feed WHERE OrderDate IS NOT NULL GROUP BY 1, 2"""

ORDER_CATCH_UP_LOAD_SQL = LOADED + """
SELECT 'bronze' AS layer, 'bronze_orders' AS table_name, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'silver', 'silver_orders', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM silver)"""
