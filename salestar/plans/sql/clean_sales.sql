-- clean sales, computed in DuckDB over the source tables.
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
)
SELECT * FROM clean
