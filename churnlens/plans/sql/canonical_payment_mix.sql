-- Orders and revenue per canonical payment method, folding stored spellings.
SELECT CAST(payment_method AS VARCHAR) AS payment_method,
       CAST(spellings AS BIGINT) AS spellings,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(pct_of_orders AS DECIMAL(5,2)) AS pct_of_orders,
       CAST(pct_of_revenue AS DECIMAL(5,2)) AS pct_of_revenue
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), c AS (
        SELECT *, CASE
            WHEN payment_method IS NULL OR regexp_replace(payment_method, '\s+', '', 'g') = '' THEN 'Unknown'
            WHEN lower(regexp_replace(payment_method, '\s+', '', 'g')) = 'upi' THEN 'UPI'
            WHEN lower(regexp_replace(payment_method, '\s+', '', 'g')) = 'card' THEN 'Card'
            WHEN lower(regexp_replace(payment_method, '\s+', '', 'g')) = 'netbanking' THEN 'NetBanking'
            WHEN lower(regexp_replace(payment_method, '\s+', '', 'g')) = 'cod' THEN 'COD'
            ELSE 'Other' END AS canonical
        FROM cur
    ), g AS (
        SELECT canonical, count(DISTINCT payment_method) AS spellings, count(*) AS n,
               sum(order_value) AS rev, CAST(sum(order_value) * 100 AS HUGEINT) AS cents
        FROM c GROUP BY 1
    ), t AS (SELECT *, sum(n) OVER () AS all_n, sum(cents) OVER () AS all_cents FROM g)
    SELECT canonical AS payment_method, spellings, n AS total_orders, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
           CAST((20000 * n + all_n) // (2 * all_n) AS DECIMAL(38,0)) * 0.01 AS pct_of_orders,
           CAST(sign(cents) * sign(all_cents) * ((20000 * abs(cents) + abs(all_cents)) // (2 * NULLIF(abs(all_cents), 0))) AS DECIMAL(38,0)) * 0.01 AS pct_of_revenue
    FROM t
) AS result
