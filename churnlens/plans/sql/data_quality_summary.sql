-- Customers with no orders, customers labelled churned at 2025-07-01, orders without lines.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), cust AS (
    SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), agg AS (
    SELECT customer_id, count(*) AS n, max(order_date) AS last_order
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), feat AS (
    SELECT coalesce(a.n, 0) AS total_orders,
           CASE WHEN DATE '2025-07-01' - coalesce(a.last_order, c.signup_date) > 90 THEN 1 ELSE 0 END AS churn
    FROM cust c LEFT JOIN agg a ON a.customer_id = c.customer_id
)
SELECT 'Customers with no orders' AS check_name, count(*) FILTER (WHERE total_orders = 0) AS count FROM feat
UNION ALL
SELECT 'Customers marked as churned', count(*) FILTER (WHERE churn = 1) FROM feat
UNION ALL
SELECT 'Orders without items', count(DISTINCT order_id) FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_lines)
