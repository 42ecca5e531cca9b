-- Buyers per band of mean days between orders, from current orders with a known buyer id.
SELECT CAST(cadence_band AS VARCHAR) AS cadence_band,
       CAST(buyers AS BIGINT) AS buyers,
       CAST(orders AS BIGINT) AS orders,
       CAST(avg_gap_days AS DOUBLE) AS avg_gap_days
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), b AS (
        SELECT customer_id, count(*) AS n, CAST(max(order_date) - min(order_date) AS BIGINT) AS span
        FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
    )
    SELECT CASE WHEN n <= 1 THEN 'single order'
                WHEN span <= (n - 1) * 7 THEN '0-7 days'
                WHEN span <= (n - 1) * 30 THEN '8-30 days'
                WHEN span <= (n - 1) * 90 THEN '31-90 days'
                WHEN span <= (n - 1) * 180 THEN '91-180 days'
                ELSE 'over 180 days' END AS cadence_band,
           count(*) AS buyers, sum(n) AS orders,
           avg(CASE WHEN n > 1 THEN span / (n - 1) END) AS avg_gap_days
    FROM b GROUP BY 1
) AS result
