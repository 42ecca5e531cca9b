-- Share of each first-order-month cohort that orders in each later month.
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(month_offset AS INTEGER) AS month_offset,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(retention_pct AS DECIMAL(5,2)) AS retention_pct
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), act AS (
        SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
        FROM cur WHERE customer_id IS NOT NULL
    ), coh AS (
        SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1
    ), g AS (
        SELECT c.cohort_month,
               CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
               count(*) AS active_customers
        FROM act a JOIN coh c USING (customer_id) GROUP BY 1, 2
    ), s AS (
        SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1
    )
    SELECT CAST(g.cohort_month AS DATE) AS cohort_month, g.month_offset, s.cohort_size, g.active_customers,
           CAST((20000 * g.active_customers + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.01 AS retention_pct
    FROM g JOIN s USING (cohort_month)
) AS result
