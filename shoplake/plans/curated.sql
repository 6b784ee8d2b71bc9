-- The seven curated tables as DuckDB views over the raw tables, first load,
-- load time 2025-01-01 00:00:00.  Per key the row with the greatest ordering
-- field wins (NULL lowest), ties go to the row greatest in the remaining
-- columns in table order, and only then are the rows filtered.
WITH
c_sales_order AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
  FROM (
    SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp FROM sales_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_date DESC NULLS LAST, invoice_number DESC NULLS LAST,
      payment_method DESC NULLS LAST, subtotal DESC NULLS LAST, tax DESC NULLS LAST,
      total_amount DESC NULLS LAST, order_type DESC NULLS LAST, status DESC NULLS LAST,
      notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1
  ) WHERE total_amount > 0 AND order_date IS NOT NULL
),
c_customers AS (
  SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp, coalesce(state, 'UNKNOWN') AS state_partition
  FROM (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
  ) WHERE email IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
),
c_auto_parts AS (
  SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp, coalesce(vendor, 'UNKNOWN') AS vendor_partition
  FROM (
    SELECT * FROM auto_parts
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY inventory_date DESC NULLS LAST,
      name DESC NULLS LAST, description DESC NULLS LAST, vendor DESC NULLS LAST,
      price DESC NULLS LAST) = 1
  ) WHERE price > 0
),
typed_service AS (
  SELECT serviceid, service, category, labor_minutes,
    CASE WHEN regexp_full_match(regexp_replace(replace(replace(labor_cost, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(replace(replace(labor_cost, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS labor_cost
  FROM service
),
c_service AS (
  SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp, coalesce(category, 'UNKNOWN') AS category_partition
  FROM (
    SELECT * FROM typed_service
    QUALIFY row_number() OVER (PARTITION BY serviceid ORDER BY service DESC NULLS LAST,
      category DESC NULLS LAST, labor_minutes DESC NULLS LAST, labor_cost DESC NULLS LAST) = 1
  ) WHERE labor_cost >= 0
),
c_service_parts AS (
  SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp
  FROM (
    SELECT * FROM service_parts
    QUALIFY row_number() OVER (PARTITION BY service_part_id ORDER BY created_at DESC NULLS LAST,
      serviceid DESC NULLS LAST, sku DESC NULLS LAST, quantity DESC NULLS LAST) = 1
  ) WHERE serviceid IS NOT NULL AND sku IS NOT NULL AND quantity > 0
),
c_sales_order_parts AS (
  SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp
  FROM (
    SELECT * FROM sales_order_parts
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY created_at DESC NULLS LAST,
      order_id DESC NULLS LAST, part_id DESC NULLS LAST, sku DESC NULLS LAST,
      part_description DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
      line_total DESC NULLS LAST) = 1
  ) WHERE order_id IS NOT NULL AND quantity > 0 AND line_total > 0
),
c_sales_order_services AS (
  SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_timestamp
  FROM (
    SELECT * FROM sales_order_services
    QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY created_at DESC NULLS LAST,
      order_id DESC NULLS LAST, serviceid DESC NULLS LAST, service_description DESC NULLS LAST,
      quantity DESC NULLS LAST, labor_minutes DESC NULLS LAST, labor_cost DESC NULLS LAST,
      parts_cost DESC NULLS LAST, line_total DESC NULLS LAST, vehicle_id DESC NULLS LAST,
      technician_id DESC NULLS LAST, service_status DESC NULLS LAST) = 1
  ) WHERE order_id IS NOT NULL AND serviceid IS NOT NULL AND quantity > 0 AND line_total > 0
)
