-- Stability index of each feature over bins at the tenths of the earlier day's values.
WITH ends AS (SELECT unnest([DATE '2025-03-31', DATE '2025-06-30']) AS as_of
), cust AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), known AS (
    SELECT e.as_of, o.* FROM ends e JOIN shop_orders o ON o.ingested_at < e.as_of + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY e.as_of, o.order_id ORDER BY o.ingested_at DESC) = 1
), tot AS (
    SELECT as_of, customer_id, count(*) AS n, sum(order_value) AS s, count(order_value) AS v, max(order_date) AS last_order
    FROM known WHERE order_date <= as_of AND customer_id IS NOT NULL GROUP BY 1, 2
), snap AS (
    SELECT e.as_of, c.customer_id, c.age, c.gender, c.city, coalesce(t.n, 0) AS total_orders,
           CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS total_spent, coalesce(t.s / nullif(t.v, 0), 0.0) AS avg_order_value,
           CAST(e.as_of - coalesce(t.last_order, c.signup_date) AS INTEGER) AS days_since_last_order
    FROM ends e JOIN cust c ON c.signup_date <= e.as_of
    LEFT JOIN tot t ON t.as_of = e.as_of AND t.customer_id = c.customer_id
), melted AS (
SELECT as_of, 'age' AS feature, CAST(age AS DOUBLE) AS num, NULL AS txt FROM snap
    UNION ALL SELECT as_of, 'total_orders' AS feature, CAST(total_orders AS DOUBLE) AS num, NULL AS txt FROM snap
    UNION ALL SELECT as_of, 'total_spent' AS feature, CAST(total_spent AS DOUBLE) AS num, NULL AS txt FROM snap
    UNION ALL SELECT as_of, 'avg_order_value' AS feature, CAST(round(CAST(avg_order_value AS DECIMAL(30,12)), 2) AS DOUBLE) AS num, NULL AS txt FROM snap
    UNION ALL SELECT as_of, 'days_since_last_order' AS feature, CAST(days_since_last_order AS DOUBLE) AS num, NULL AS txt FROM snap
    UNION ALL SELECT as_of, 'gender', NULL, gender FROM snap
    UNION ALL SELECT as_of, 'city', NULL, city FROM snap
), ranked AS (
    SELECT feature, num, row_number() OVER (PARTITION BY feature ORDER BY num) AS r, count(*) OVER (PARTITION BY feature) AS n
    FROM melted WHERE as_of = DATE '2025-03-31' AND num IS NOT NULL
), cuts AS (
    SELECT DISTINCT feature, num AS cut FROM ranked, range(1, 10) t(k) WHERE r = (k * n + 9) // 10
), binned AS (
    SELECT as_of, feature, coalesce(txt, CASE WHEN num IS NOT NULL THEN CAST((SELECT count(*) FROM cuts c WHERE c.feature = m.feature AND c.cut < m.num) AS VARCHAR) END) AS bin
    FROM melted m
), shares AS (
    SELECT feature, bin,
           greatest(count(*) FILTER (WHERE as_of = DATE '2025-03-31') / (SELECT count(*) FROM snap WHERE as_of = DATE '2025-03-31'), 0.0001) AS b,
           greatest(count(*) FILTER (WHERE as_of = DATE '2025-06-30') / (SELECT count(*) FROM snap WHERE as_of = DATE '2025-06-30'), 0.0001) AS c
    FROM binned GROUP BY 1, 2
)
SELECT feature, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY 1
