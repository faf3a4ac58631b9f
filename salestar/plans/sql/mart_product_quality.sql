-- mart product quality, computed in DuckDB over the source tables.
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
),
dim_seller_k AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_nk) AS INTEGER) AS seller_id, first_name, last_name, email, country, postal_code, seller_nk
  FROM (SELECT DISTINCT ON (seller_nk) seller_nk, seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email, seller_country AS country, seller_postal_code AS postal_code FROM keyed ORDER BY seller_nk, seller_first_name NULLS FIRST, seller_last_name NULLS FIRST, seller_email NULLS FIRST, seller_country NULLS FIRST, seller_postal_code NULLS FIRST)
),
dim_product_k AS (
  SELECT CAST(row_number() OVER (ORDER BY product_nk) AS INTEGER) AS product_id, name, category, price, quantity, weight, color, size, brand, material, description, rating, reviews, release_date, expiry_date, product_nk
  FROM (SELECT DISTINCT ON (product_nk) product_nk, product_name AS name, product_category AS category, product_price AS price, product_quantity AS quantity, product_weight AS weight, product_color AS color, product_size AS size, product_brand AS brand, product_material AS material, product_description AS description, product_rating AS rating, product_reviews AS reviews, release_date_parsed AS release_date, expiry_date_parsed AS expiry_date FROM keyed ORDER BY product_nk, product_name NULLS FIRST, product_category NULLS FIRST, product_price NULLS FIRST, product_quantity NULLS FIRST, product_weight NULLS FIRST, product_color NULLS FIRST, product_size NULLS FIRST, product_brand NULLS FIRST, product_material NULLS FIRST, product_description NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST, release_date_parsed NULLS FIRST, expiry_date_parsed NULLS FIRST)
),
dim_store_k AS (
  SELECT CAST(row_number() OVER (ORDER BY store_nk) AS INTEGER) AS store_id, name, location, city, state, country, phone, email, store_nk
  FROM (SELECT DISTINCT ON (store_nk) store_nk, store_name AS name, store_location AS location, store_city AS city, store_state AS state, store_country AS country, store_phone AS phone, store_email AS email FROM keyed ORDER BY store_nk, store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST)
),
dim_supplier_k AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_nk) AS INTEGER) AS supplier_id, name, contact, email, phone, address, city, country, supplier_nk
  FROM (SELECT DISTINCT ON (supplier_nk) supplier_nk, supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone, supplier_address AS address, supplier_city AS city, supplier_country AS country FROM keyed ORDER BY supplier_nk, supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST)
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS date_id, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
    CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, strftime(full_date, '%B') AS month_name
  FROM (SELECT DISTINCT sale_date_parsed AS full_date FROM clean WHERE sale_date_parsed IS NOT NULL)
),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, seller_id NULLS FIRST, product_id NULLS FIRST,
      store_id NULLS FIRST, supplier_id NULLS FIRST, date_id NULLS FIRST, sale_quantity NULLS FIRST,
      sale_total_price NULLS FIRST) AS INTEGER) AS sale_id,
    customer_id, seller_id, product_id, store_id, supplier_id, date_id,
    CAST(sale_quantity AS INTEGER) AS sale_quantity, CAST(sale_total_price AS DECIMAL(14,2)) AS sale_total_price
  FROM keyed
  JOIN dim_customer_k USING (customer_nk)
  JOIN dim_seller_k USING (seller_nk)
  JOIN dim_product_k USING (product_nk)
  JOIN dim_store_k USING (store_nk)
  JOIN dim_supplier_k USING (supplier_nk)
  JOIN dim_date ON keyed.sale_date_parsed = dim_date.full_date
),
dim_customer AS (SELECT * EXCLUDE (customer_nk) FROM dim_customer_k),
dim_seller AS (SELECT * EXCLUDE (seller_nk) FROM dim_seller_k),
dim_product AS (SELECT * EXCLUDE (product_nk) FROM dim_product_k),
dim_store AS (SELECT * EXCLUDE (store_nk) FROM dim_store_k),
dim_supplier AS (SELECT * EXCLUDE (supplier_nk) FROM dim_supplier_k),
rating_sales_corr AS (
  SELECT coalesce(CASE WHEN isnan(corr(CAST(rating AS DOUBLE), CAST(sale_quantity AS DOUBLE))) THEN NULL
    ELSE corr(CAST(rating AS DOUBLE), CAST(sale_quantity AS DOUBLE)) END, 0.0) AS correlation
  FROM fact_sales JOIN dim_product USING (product_id)
  WHERE rating IS NOT NULL AND sale_quantity IS NOT NULL
),
mart_product_quality AS (
  SELECT product_id, name AS product_name, category AS product_category, brand AS product_brand,
    CAST(min(rating) AS DOUBLE) AS avg_rating, CAST(sum(reviews) AS BIGINT) AS total_reviews,
    CAST(sum(sale_quantity) AS BIGINT) AS total_sales_qty, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue,
    CAST(row_number() OVER (ORDER BY min(rating) DESC NULLS LAST, product_id) AS INTEGER) AS rating_rank_best,
    CAST(row_number() OVER (ORDER BY min(rating) ASC NULLS FIRST, product_id) AS INTEGER) AS rating_rank_worst,
    (SELECT correlation FROM rating_sales_corr) AS rating_sales_correlation
  FROM fact_sales JOIN dim_product USING (product_id)
  GROUP BY product_id, name, category, brand
)
SELECT * FROM mart_product_quality
