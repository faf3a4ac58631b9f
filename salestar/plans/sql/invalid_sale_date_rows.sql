-- invalid sale date rows, computed in DuckDB over the source tables.
SELECT source_file, id, sale_date
FROM sale_records
WHERE CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  THEN CAST(try_strptime(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END IS NULL
