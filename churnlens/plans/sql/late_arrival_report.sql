-- Arrival delay of every delivered order row, per delay band.
SELECT CAST(delay_band AS VARCHAR) AS delay_band,
       CAST(rows AS BIGINT) AS rows,
       CAST(orders AS BIGINT) AS orders,
       CAST(pct_of_rows AS DECIMAL(5,2)) AS pct_of_rows,
       CAST(max_delay_days AS INTEGER) AS max_delay_days
FROM (
    WITH d AS (
        SELECT order_id, CAST(floor(epoch(ingested_at - CAST(order_date AS TIMESTAMP)) / 86400) AS INTEGER) AS delay_days
        FROM shop_orders
    ), g AS (
        SELECT CASE WHEN delay_days < 0 THEN 'before order'
                    WHEN delay_days = 0 THEN 'same day'
                    WHEN delay_days <= 3 THEN '1-3 days'
                    WHEN delay_days <= 7 THEN '4-7 days'
                    WHEN delay_days <= 30 THEN '8-30 days'
                    ELSE 'over 30 days' END AS delay_band,
               count(*) AS n, count(DISTINCT order_id) AS orders, max(delay_days) AS max_delay_days
        FROM d GROUP BY 1
    )
    SELECT delay_band, n AS rows, orders,
           CAST((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DECIMAL(38,0)) * 0.01 AS pct_of_rows,
           max_delay_days
    FROM g
) AS result
