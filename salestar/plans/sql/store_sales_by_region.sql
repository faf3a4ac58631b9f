-- stores and their sales by region, computed in DuckDB over the source tables.
WITH sales AS (
  SELECT *, CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sold
  FROM sale_records
),
rows AS (
  SELECT trim(store_country, ' ') AS country, trim(store_state, ' ') AS state, sold, sale_total_price,
    concat_ws('||', coalesce(trim(store_name, ' '), '<NULL>'), coalesce(trim(store_location, ' '), '<NULL>'), coalesce(trim(store_city, ' '), '<NULL>'), coalesce(trim(store_state, ' '), '<NULL>'), coalesce(trim(store_country, ' '), '<NULL>'), coalesce(trim(store_phone, ' '), '<NULL>'), coalesce(trim(store_email, ' '), '<NULL>')) AS store
  FROM sales
)
SELECT CASE grouping(country) + grouping(state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'total' END AS level, country, state,
  count(DISTINCT store) AS stores, count(DISTINCT store) FILTER (sold IS NOT NULL) AS selling_stores, count(sold) AS total_sales,
  CAST(sum(sale_total_price) FILTER (sold IS NOT NULL) AS DOUBLE) AS total_revenue,
  CAST((20000 * sum(CAST(round(sale_total_price * 100) AS HUGEINT)) FILTER (sold IS NOT NULL) + count(sale_total_price) FILTER (sold IS NOT NULL)) // (2 * count(sale_total_price) FILTER (sold IS NOT NULL)) AS DOUBLE) / 1e6 AS avg_check
FROM rows GROUP BY ROLLUP (country, state)
