-- Orders and revenue per payment method as stored, with shares of all orders and revenue.
SELECT CAST(payment_method AS VARCHAR) AS payment_method,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value,
       CAST(pct_of_orders AS DECIMAL(5,2)) AS pct_of_orders,
       CAST(pct_of_revenue AS DECIMAL(5,2)) AS pct_of_revenue
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), g AS (
        SELECT payment_method, count(*) AS n, sum(order_value) AS rev,
               CAST(sum(order_value) * 100 AS HUGEINT) AS cents, count(order_value) AS valued
        FROM cur GROUP BY 1
    ), t AS (
        SELECT *, sum(n) OVER () AS all_n, sum(cents) OVER () AS all_cents FROM g
    )
    SELECT payment_method, n AS total_orders, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
           CAST(sign(cents) * ((2 * abs(cents) + valued) // (2 * NULLIF(valued, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
           CAST((20000 * n + all_n) // (2 * all_n) AS DECIMAL(38,0)) * 0.01 AS pct_of_orders,
           CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * NULLIF(abs(all_cents), 0))) AS DECIMAL(38,0)) * 0.01 AS pct_of_revenue
    FROM t
) AS result
