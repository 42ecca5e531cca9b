-- Per signup month: customers registered and the share who ever ordered.
SELECT CAST(cohort AS VARCHAR) AS cohort,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(activation_rate_pct AS DECIMAL(5,2)) AS activation_rate_pct
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), buyers AS (
        SELECT DISTINCT customer_id FROM cur WHERE customer_id IS NOT NULL
    ), g AS (
        SELECT strftime(date_trunc('month', c.signup_date), '%b %Y') AS cohort,
               count(*) AS cohort_size,
               count(b.customer_id) AS active_customers
        FROM cust c LEFT JOIN buyers b ON b.customer_id = c.customer_id
        GROUP BY 1
    )
    SELECT cohort, cohort_size, active_customers,
           CAST((20000 * active_customers + cohort_size) // (2 * cohort_size) AS DECIMAL(38,0)) * 0.01 AS activation_rate_pct
    FROM g
) AS result
