-- Customers, revenue and order rates by gender and age band, non-buyers included.
SELECT CAST(gender AS VARCHAR) AS gender,
       CAST(age_group AS VARCHAR) AS age_group,
       CAST(customer_count AS BIGINT) AS customer_count,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(avg_orders_per_customer AS DECIMAL(20,2)) AS avg_orders_per_customer
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), g AS (
        SELECT c.gender,
               CASE WHEN c.age BETWEEN 18 AND 25 THEN '18-25'
                    WHEN c.age BETWEEN 26 AND 35 THEN '26-35'
                    WHEN c.age BETWEEN 36 AND 45 THEN '36-45'
                    WHEN c.age BETWEEN 46 AND 55 THEN '46-55'
                    ELSE '56+' END AS age_group,
               count(DISTINCT c.customer_id) AS customer_count,
               sum(o.order_value) AS rev,
               CAST(sum(o.order_value) * 100 AS HUGEINT) AS cents,
               count(o.order_value) AS valued,
               count(o.order_id) AS orders
        FROM cust c LEFT JOIN cur o ON o.customer_id = c.customer_id
        GROUP BY 1, 2
    )
    SELECT gender, age_group, customer_count,
           CAST(sign(cents) * ((2 * abs(cents) + valued) // (2 * NULLIF(valued, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
           CAST(rev AS DECIMAL(20,2)) AS total_revenue,
           CAST((200 * orders + customer_count) // (2 * customer_count) AS DECIMAL(38,0)) * 0.01 AS avg_orders_per_customer
    FROM g
) AS result
