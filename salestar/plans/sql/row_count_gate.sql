-- row count gate, computed in DuckDB over the source tables.
SELECT count(*) AS actual, CAST(10000 AS BIGINT) AS expected, count(*) = 10000 AS ok FROM sale_records
