-- sales by category, country and quarter with every subtotal, computed in DuckDB over the source tables.
WITH sales AS (
  SELECT *, CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sold
  FROM sale_records
),
axes AS (
  SELECT trim(product_category, ' ') AS product_category, trim(store_country, ' ') AS store_country, {'year': year(sold), 'quarter': quarter(sold)} AS period,
    nullif(lower(trim(customer_email, ' ')), '') AS email, sale_quantity, sale_total_price
  FROM sales WHERE sold IS NOT NULL
)
SELECT grouping(product_category) = 0 AS by_category, grouping(store_country) = 0 AS by_country, grouping(period) = 0 AS by_quarter,
  product_category, store_country, CAST(period.year AS INTEGER) AS year, CAST(period.quarter AS INTEGER) AS quarter,
  count(*) AS total_sales, CAST(sum(sale_quantity) AS BIGINT) AS total_units, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue,
  CAST((20000 * sum(CAST(round(sale_total_price * 100) AS HUGEINT)) + count(sale_total_price)) // (2 * count(sale_total_price)) AS DOUBLE) / 1e6 AS avg_check, count(DISTINCT email) AS customers
FROM axes GROUP BY CUBE (product_category, store_country, period)
