-- Revenue, buyers, orders and per-buyer ratios per city, from current orders of known customers.
-- Ratios are rounded half away from zero in exact integer cents.
SELECT CAST(city AS VARCHAR) AS city,
       CAST(total_customers AS BIGINT) AS total_customers,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value,
       CAST(revenue_per_customer AS DECIMAL(20,2)) AS revenue_per_customer,
       CAST(orders_per_customer AS DECIMAL(20,2)) AS orders_per_customer
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), agg AS (
        SELECT c.city,
               count(DISTINCT c.customer_id) AS total_customers,
               count(*) AS total_orders,
               sum(o.order_value) AS revenue,
               CAST(sum(o.order_value) * 100 AS HUGEINT) AS cents,
               count(o.order_value) AS valued
        FROM cur o JOIN cust c ON o.customer_id = c.customer_id
        GROUP BY c.city
    )
    SELECT city,
           total_customers,
           total_orders,
           CAST(revenue AS DECIMAL(20,2)) AS total_revenue,
           CAST(sign(cents) * ((2 * abs(cents) + valued) // (2 * NULLIF(valued, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
           CAST(sign(cents) * ((2 * abs(cents) + total_customers) // (2 * total_customers)) AS DECIMAL(38,0)) * 0.01 AS revenue_per_customer,
           CAST((200 * total_orders + total_customers) // (2 * total_customers) AS DECIMAL(38,0)) * 0.01 AS orders_per_customer
    FROM agg
) AS result
