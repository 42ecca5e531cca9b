-- The 20 highest-spending buyers with recency and estimated monthly value at 2025-07-01.
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(name AS VARCHAR) AS name,
       CAST(city AS VARCHAR) AS city,
       CAST(gender AS VARCHAR) AS gender,
       CAST(age AS INTEGER) AS age,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(lifetime_value AS DECIMAL(20,2)) AS lifetime_value,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value,
       CAST(last_order_date AS DATE) AS last_order_date,
       CAST(days_since_last_order AS INTEGER) AS days_since_last_order,
       CAST(estimated_monthly_value AS DECIMAL(20,2)) AS estimated_monthly_value
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), agg AS (
        SELECT c.customer_id, c.name, c.city, c.gender, c.age,
               count(*) AS total_orders, sum(o.order_value) AS ltv,
               CAST(sum(o.order_value) * 100 AS HUGEINT) AS cents, count(o.order_value) AS valued,
               max(o.order_date) AS last_order_date, min(o.order_date) AS first_order_date
        FROM cur o JOIN cust c ON o.customer_id = c.customer_id
        GROUP BY 1, 2, 3, 4, 5
    ), s AS (
        SELECT *, CAST(last_order_date - first_order_date AS BIGINT) AS span FROM agg
    )
    SELECT customer_id, name, city, gender, age, total_orders,
           CAST(ltv AS DECIMAL(20,2)) AS lifetime_value,
           CAST(sign(cents) * ((2 * abs(cents) + valued) // (2 * NULLIF(valued, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
           last_order_date,
           CAST(DATE '2025-07-01' - last_order_date AS INTEGER) AS days_since_last_order,
           CAST(sign(cents) * ((2 * 30 * abs(cents) + span) // (2 * NULLIF(span, 0))) AS DECIMAL(38,0)) * 0.01 AS estimated_monthly_value
    FROM s
    ORDER BY ltv DESC NULLS FIRST, customer_id
    LIMIT 20
) AS result
