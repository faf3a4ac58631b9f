-- cardinality profile, computed in DuckDB over the source tables.
SELECT 'customer_email' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT customer_email FROM sale_records)
UNION ALL
SELECT 'seller_email' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT seller_email FROM sale_records)
UNION ALL
SELECT 'store_name' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT store_name FROM sale_records)
UNION ALL
SELECT 'store_name_city_country' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT store_name, store_city, store_country FROM sale_records)
UNION ALL
SELECT 'supplier_name_country' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT supplier_name, supplier_country FROM sale_records)
UNION ALL
SELECT 'product_name' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT product_name FROM sale_records)
UNION ALL
SELECT 'product_name_category_brand' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT product_name, product_category, product_brand FROM sale_records)
UNION ALL
SELECT 'sale_date' AS profile, CAST(count(*) AS BIGINT) AS distinct_count FROM (SELECT DISTINCT sale_date FROM sale_records)
