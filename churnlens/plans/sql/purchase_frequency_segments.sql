-- Buyers (customer_id as stored, NULL one group) by order count segment.
SELECT CAST(customer_segment AS VARCHAR) AS customer_segment,
       CAST(customers AS BIGINT) AS customers,
       CAST(percentage AS DECIMAL(5,2)) AS percentage,
       CAST(avg_orders AS DECIMAL(20,2)) AS avg_orders
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), per AS (
        SELECT customer_id, count(*) AS n FROM cur GROUP BY customer_id
    ), seg AS (
        SELECT CASE WHEN n = 1 THEN 'One-time'
                    WHEN n BETWEEN 2 AND 5 THEN 'Occasional (2-5)'
                    WHEN n BETWEEN 6 AND 10 THEN 'Regular (6-10)'
                    ELSE 'Loyal (10+)' END AS customer_segment,
               count(*) AS customers, sum(n) AS orders
        FROM per GROUP BY 1
    )
    SELECT customer_segment, customers,
           CAST((20000 * customers + sum(customers) OVER ()) // (2 * sum(customers) OVER ()) AS DECIMAL(38,0)) * 0.01 AS percentage,
           CAST((200 * orders + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS avg_orders
    FROM seg
) AS result
