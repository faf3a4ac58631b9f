-- customer email variants, computed in DuckDB over the source tables.
WITH clean AS (
  SELECT
    id,
    trim(customer_first_name, ' ') AS customer_first_name,
    trim(customer_last_name, ' ') AS customer_last_name,
    customer_age,
    trim(customer_email, ' ') AS customer_email,
    trim(customer_country, ' ') AS customer_country,
    trim(customer_postal_code, ' ') AS customer_postal_code,
    trim(customer_pet_type, ' ') AS customer_pet_type,
    trim(customer_pet_name, ' ') AS customer_pet_name,
    trim(customer_pet_breed, ' ') AS customer_pet_breed,
    trim(seller_first_name, ' ') AS seller_first_name,
    trim(seller_last_name, ' ') AS seller_last_name,
    trim(seller_email, ' ') AS seller_email,
    trim(seller_country, ' ') AS seller_country,
    trim(seller_postal_code, ' ') AS seller_postal_code,
    trim(product_name, ' ') AS product_name,
    trim(product_category, ' ') AS product_category,
    product_price,
    product_quantity,
    trim(sale_date, ' ') AS sale_date,
    sale_customer_id,
    sale_seller_id,
    sale_product_id,
    sale_quantity,
    sale_total_price,
    trim(store_name, ' ') AS store_name,
    trim(store_location, ' ') AS store_location,
    trim(store_city, ' ') AS store_city,
    trim(store_state, ' ') AS store_state,
    trim(store_country, ' ') AS store_country,
    trim(store_phone, ' ') AS store_phone,
    trim(store_email, ' ') AS store_email,
    trim(pet_category, ' ') AS pet_category,
    product_weight,
    trim(product_color, ' ') AS product_color,
    trim(product_size, ' ') AS product_size,
    trim(product_brand, ' ') AS product_brand,
    trim(product_material, ' ') AS product_material,
    trim(product_description, ' ') AS product_description,
    product_rating,
    product_reviews,
    trim(product_release_date, ' ') AS product_release_date,
    trim(product_expiry_date, ' ') AS product_expiry_date,
    trim(supplier_name, ' ') AS supplier_name,
    trim(supplier_contact, ' ') AS supplier_contact,
    trim(supplier_email, ' ') AS supplier_email,
    trim(supplier_phone, ' ') AS supplier_phone,
    trim(supplier_address, ' ') AS supplier_address,
    trim(supplier_city, ' ') AS supplier_city,
    trim(supplier_country, ' ') AS supplier_country,
    source_file,
    ingested_at,
    CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(sale_date, ' '), '%m/%d/%Y') AS DATE) END AS sale_date_parsed,
    CASE WHEN regexp_full_match(trim(product_release_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(product_release_date, ' '), '%m/%d/%Y') AS DATE) END AS release_date_parsed,
    CASE WHEN regexp_full_match(trim(product_expiry_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(product_expiry_date, ' '), '%m/%d/%Y') AS DATE) END AS expiry_date_parsed
  FROM sale_records
),
keyed AS (
  SELECT *,
    sha256(concat_ws('||', coalesce(CAST(customer_first_name AS VARCHAR), '<NULL>'), coalesce(CAST(customer_last_name AS VARCHAR), '<NULL>'), coalesce(CAST(customer_age AS VARCHAR), '<NULL>'), coalesce(CAST(customer_email AS VARCHAR), '<NULL>'), coalesce(CAST(customer_country AS VARCHAR), '<NULL>'), coalesce(CAST(customer_postal_code AS VARCHAR), '<NULL>'), coalesce(CAST(customer_pet_type AS VARCHAR), '<NULL>'), coalesce(CAST(customer_pet_name AS VARCHAR), '<NULL>'), coalesce(CAST(customer_pet_breed AS VARCHAR), '<NULL>'), coalesce(CAST(pet_category AS VARCHAR), '<NULL>'))) AS customer_nk,
    sha256(concat_ws('||', coalesce(CAST(seller_first_name AS VARCHAR), '<NULL>'), coalesce(CAST(seller_last_name AS VARCHAR), '<NULL>'), coalesce(CAST(seller_email AS VARCHAR), '<NULL>'), coalesce(CAST(seller_country AS VARCHAR), '<NULL>'), coalesce(CAST(seller_postal_code AS VARCHAR), '<NULL>'))) AS seller_nk,
    sha256(concat_ws('||', coalesce(CAST(product_name AS VARCHAR), '<NULL>'), coalesce(CAST(product_category AS VARCHAR), '<NULL>'), coalesce(CAST(product_price AS VARCHAR), '<NULL>'), coalesce(CAST(product_quantity AS VARCHAR), '<NULL>'), coalesce(CAST(product_weight AS VARCHAR), '<NULL>'), coalesce(CAST(product_color AS VARCHAR), '<NULL>'), coalesce(CAST(product_size AS VARCHAR), '<NULL>'), coalesce(CAST(product_brand AS VARCHAR), '<NULL>'), coalesce(CAST(product_material AS VARCHAR), '<NULL>'), coalesce(CAST(product_description AS VARCHAR), '<NULL>'), coalesce(CAST(product_rating AS VARCHAR), '<NULL>'), coalesce(CAST(product_reviews AS VARCHAR), '<NULL>'), coalesce(CAST(release_date_parsed AS VARCHAR), '<NULL>'), coalesce(CAST(expiry_date_parsed AS VARCHAR), '<NULL>'))) AS product_nk,
    sha256(concat_ws('||', coalesce(CAST(store_name AS VARCHAR), '<NULL>'), coalesce(CAST(store_location AS VARCHAR), '<NULL>'), coalesce(CAST(store_city AS VARCHAR), '<NULL>'), coalesce(CAST(store_state AS VARCHAR), '<NULL>'), coalesce(CAST(store_country AS VARCHAR), '<NULL>'), coalesce(CAST(store_phone AS VARCHAR), '<NULL>'), coalesce(CAST(store_email AS VARCHAR), '<NULL>'))) AS store_nk,
    sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), '<NULL>'), coalesce(CAST(supplier_contact AS VARCHAR), '<NULL>'), coalesce(CAST(supplier_email AS VARCHAR), '<NULL>'), coalesce(CAST(supplier_phone AS VARCHAR), '<NULL>'), coalesce(CAST(supplier_address AS VARCHAR), '<NULL>'), coalesce(CAST(supplier_city AS VARCHAR), '<NULL>'), coalesce(CAST(supplier_country AS VARCHAR), '<NULL>'))) AS supplier_nk
  FROM clean
),
dim_customer_k AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_nk) AS INTEGER) AS customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed, pet_category, customer_nk
  FROM (SELECT DISTINCT ON (customer_nk) customer_nk, customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed, pet_category AS pet_category FROM keyed ORDER BY customer_nk, customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_age NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST, customer_postal_code NULLS FIRST, customer_pet_type NULLS FIRST, customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST, pet_category NULLS FIRST)
)
SELECT email, members, records FROM
  (SELECT email, count(*) AS members FROM dim_customer_k WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  JOIN (SELECT customer_email AS email, count(*) AS records FROM clean GROUP BY customer_email) USING (email)
