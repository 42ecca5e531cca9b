-- Customers idle for more than 90 days at 2025-07-01, non-buyers included.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), cust AS (
    SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), agg AS (
    SELECT customer_id, count(*) AS n, sum(order_value) AS spent, max(order_date) AS last_order
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), prof AS (
    SELECT c.customer_id, c.name, c.city, c.gender, c.age,
           coalesce(a.last_order, c.signup_date) AS last_order_date,
           coalesce(a.n, 0) AS total_orders,
           CAST(coalesce(a.spent, 0) AS DECIMAL(20,2)) AS lifetime_value
    FROM cust c LEFT JOIN agg a ON a.customer_id = c.customer_id
)
SELECT customer_id, name, city, gender, age, last_order_date,
       CAST(DATE '2025-07-01' - last_order_date AS INTEGER) AS days_inactive,
       total_orders, lifetime_value
FROM prof
WHERE DATE '2025-07-01' - last_order_date > 90
