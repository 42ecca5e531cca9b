-- Rows read, dropped repeats, written and quarantined per base table; a NULL rule result passes.
WITH c AS (SELECT DISTINCT * FROM customers),
c_bad AS (
    SELECT count(*) FILTER (WHERE coalesce(name IS NULL, false) OR coalesce(length(name) > 100, false)
        OR coalesce(gender NOT IN ('Male', 'Female', 'Other'), false) OR coalesce(age NOT BETWEEN 18 AND 65, false)
        OR city IS NULL OR coalesce(length(city) > 50, false) OR signup_date IS NULL) AS q,
        count(*) AS kept
    FROM c
),
p AS (SELECT DISTINCT * FROM products),
p_bad AS (
    SELECT count(*) FILTER (WHERE coalesce(length(product_name) > 100, false) OR coalesce(length(category) > 50, false)
        OR coalesce(price <= 0, false)) AS q, count(*) AS kept
    FROM p
),
o AS (
    SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
o_bad AS (
    SELECT count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
        OR coalesce(payment_method NOT IN ('UPI', 'Card', 'NetBanking', 'COD'), false)
        OR coalesce(order_value <= 0, false)) AS q, count(*) AS kept
    FROM o
),
l AS (SELECT DISTINCT * FROM order_lines),
l_bad AS (
    SELECT count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
        OR product_id NOT IN (SELECT product_id FROM products) OR coalesce(quantity <= 0, false)) AS q,
        count(*) AS kept
    FROM l
),
a AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_login DESC NULLS LAST, activity_id DESC) AS pos
    FROM (SELECT DISTINCT * FROM customer_activity)
),
a_bad AS (
    SELECT count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR pos > 1
        OR last_login IS NULL OR coalesce(support_tickets < 0, false)) AS q, count(*) AS kept
    FROM a
)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       (SELECT count(*) FROM customers) - kept AS duplicates_dropped, kept - q AS rows_written, q AS rows_quarantined FROM c_bad
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products) - kept, kept - q, q FROM p_bad
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM shop_orders) - kept, kept - q, q FROM o_bad
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines) - kept, kept - q, q FROM l_bad
UNION ALL SELECT 'customer_activity', (SELECT count(*) FROM customer_activity), (SELECT count(*) FROM customer_activity) - kept, kept - q, q FROM a_bad
