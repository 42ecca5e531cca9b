-- Dense revenue rank and spend decile over all buyers; the first 25.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), cust AS (
    SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), agg AS (
    SELECT c.customer_id, c.name, c.city, sum(o.order_value) AS total_spent, count(*) AS total_orders
    FROM cur o JOIN cust c ON o.customer_id = c.customer_id
    GROUP BY 1, 2, 3
)
SELECT customer_id, name, city, CAST(total_spent AS DECIMAL(20,2)) AS total_spent, total_orders,
       CAST(dense_rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
       CAST(ntile(10) OVER (ORDER BY total_spent DESC NULLS FIRST, customer_id) AS INTEGER) AS decile_group
FROM agg
ORDER BY total_spent DESC NULLS FIRST, customer_id
LIMIT 25
