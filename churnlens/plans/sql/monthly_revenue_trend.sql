-- Monthly revenue, orders, average order value and growth over the previous month with orders.
SELECT CAST(month_label AS VARCHAR) AS month_label,
       CAST(monthly_revenue AS DECIMAL(20,2)) AS monthly_revenue,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value,
       CAST(mom_growth_pct AS DECIMAL(20,2)) AS mom_growth_pct
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), m AS (
        SELECT date_trunc('month', order_date) AS month, sum(order_value) AS rev, count(*) AS n
        FROM cur GROUP BY 1
    ), g AS (
        SELECT *, lag(rev) OVER (ORDER BY month) AS prev,
               CAST(rev * 100 AS HUGEINT) AS cents
        FROM m
    ), d AS (
        SELECT *, CAST((rev - prev) * 100 AS HUGEINT) AS diff_cents, CAST(prev * 100 AS HUGEINT) AS prev_cents FROM g
    )
    SELECT strftime(month, '%b %Y') AS month_label,
           CAST(rev AS DECIMAL(20,2)) AS monthly_revenue,
           n AS total_orders,
           CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS avg_order_value,
           CAST(sign(diff_cents) * sign(prev_cents)
                * ((2 * 10000 * abs(diff_cents) + abs(prev_cents)) // (2 * NULLIF(abs(prev_cents), 0))) AS DECIMAL(38,0)) * 0.01 AS mom_growth_pct
    FROM d
) AS result
