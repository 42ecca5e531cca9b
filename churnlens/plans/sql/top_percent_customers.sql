-- Buyers whose percent rank by descending spend (NULL spend highest) is at most 0.10.
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(name AS VARCHAR) AS name,
       CAST(total_spent AS DECIMAL(20,2)) AS total_spent,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), agg AS (
        SELECT c.customer_id, c.name, sum(o.order_value) AS total_spent, count(*) AS total_orders
        FROM cur o JOIN cust c ON o.customer_id = c.customer_id
        GROUP BY c.customer_id, c.name
    ), ranked AS (
        SELECT *, percent_rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS pr,
               CAST(total_spent * 100 AS HUGEINT) AS cents
        FROM agg
    )
    SELECT customer_id, name, CAST(total_spent AS DECIMAL(20,2)) AS total_spent, total_orders,
           CAST(sign(cents) * ((2 * abs(cents) + total_orders) // (2 * total_orders)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value
    FROM ranked
    WHERE pr <= 0.10
) AS result
