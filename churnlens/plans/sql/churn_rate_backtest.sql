-- Churn as it stood at each month end, from the order versions that had arrived by then.
SELECT CAST(as_of AS DATE) AS as_of,
       CAST(customers AS BIGINT) AS customers,
       CAST(buyers AS BIGINT) AS buyers,
       CAST(churned AS BIGINT) AS churned,
       CAST(churn_rate_pct AS DECIMAL(5,2)) AS churn_rate_pct
FROM (
    WITH ends AS (
        SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS as_of
        FROM range(DATE '2024-02-01', DATE '2025-07-02', INTERVAL 1 MONTH) t(d)
    ), known AS (
        SELECT e.as_of, o.*
        FROM ends e JOIN shop_orders o ON CAST(o.ingested_at AS DATE) <= e.as_of
        QUALIFY row_number() OVER (PARTITION BY e.as_of, o.order_id ORDER BY o.ingested_at DESC) = 1
    ), last_order AS (
        SELECT as_of, customer_id, max(order_date) AS last_order
        FROM known WHERE order_date <= as_of AND customer_id IS NOT NULL GROUP BY 1, 2
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), counted AS (
        SELECT e.as_of, c.customer_id, c.signup_date, l.last_order
        FROM ends e JOIN cust c ON c.signup_date <= e.as_of
        LEFT JOIN last_order l ON l.as_of = e.as_of AND l.customer_id = c.customer_id
    ), g AS (
        SELECT as_of, count(*) AS customers, count(last_order) AS buyers,
               count(*) FILTER (WHERE as_of - coalesce(last_order, signup_date) > 90) AS churned
        FROM counted GROUP BY 1
    )
    SELECT e.as_of, coalesce(g.customers, 0) AS customers, coalesce(g.buyers, 0) AS buyers,
           coalesce(g.churned, 0) AS churned,
           CAST((20000 * g.churned + g.customers) // (2 * NULLIF(g.customers, 0)) AS DECIMAL(38,0)) * 0.01 AS churn_rate_pct
    FROM ends e LEFT JOIN g USING (as_of)
) AS result
