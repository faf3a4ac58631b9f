-- late data per month of sale, computed in DuckDB over the source tables.
WITH sales AS (
  SELECT *, CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sold
  FROM sale_records
),
lags AS (SELECT year(sold) AS year, month(sold) AS month, date_diff('day', sold, CAST(ingested_at AS DATE)) AS lag, sale_total_price FROM sales WHERE sold IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS total_sales, count(*) FILTER (lag > 30) AS late_sales,
  coalesce(CAST(sum(sale_total_price) FILTER (lag > 30) AS DOUBLE), 0) AS late_revenue,
  coalesce(CAST(sum(sale_total_price) FILTER (lag > 30) AS DOUBLE), 0) / nullif(CAST(sum(sale_total_price) AS DOUBLE), 0) AS late_revenue_share,
  CAST(max(lag) AS INTEGER) AS longest_lag_days
FROM lags GROUP BY year, month
