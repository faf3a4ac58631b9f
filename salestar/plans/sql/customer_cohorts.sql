-- customer retention by month of first purchase, computed in DuckDB over the source tables.
WITH sales AS (
  SELECT *, CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sold
  FROM sale_records
),
monthly AS (
  SELECT lower(trim(customer_email, ' ')) AS email, date_trunc('month', sold) AS month, sum(sale_total_price) AS revenue
  FROM sales WHERE sold IS NOT NULL AND trim(customer_email, ' ') <> '' GROUP BY ALL
),
first_months AS (SELECT email, min(month) AS cohort_month FROM monthly GROUP BY email),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_months GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
  count(*) AS active_customers, count(*) / cohort_size AS retention, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM monthly JOIN first_months USING (email) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
