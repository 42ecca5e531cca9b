-- Versions of each order with validity times; deliveries that change nothing open no version.
WITH once AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id, ingested_at) = 1
), steps AS (
    SELECT *, row_number() OVER w = 1 AS is_first, list_filter([CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER w THEN 'customer_id' END, CASE WHEN order_date IS DISTINCT FROM lag(order_date) OVER w THEN 'order_date' END, CASE WHEN payment_method IS DISTINCT FROM lag(payment_method) OVER w THEN 'payment_method' END, CASE WHEN order_value IS DISTINCT FROM lag(order_value) OVER w THEN 'order_value' END], lambda x: x IS NOT NULL) AS changed
    FROM once WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, order_date, payment_method, order_value, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, CASE WHEN is_first THEN [] ELSE changed END AS changed_columns
FROM steps WHERE is_first OR len(changed) > 0 WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
