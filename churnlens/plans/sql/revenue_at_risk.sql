-- Total revenue, revenue of predicted churners and the share of scored revenue at risk.
SELECT CAST(metric AS VARCHAR) AS metric,
       CAST(amount AS DECIMAL(22,2)) AS amount
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), agg AS (
        SELECT customer_id, count(*) AS n, sum(order_value) AS spent, count(order_value) AS valued,
               max(order_date) AS last_order
        FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
    ), feat AS (
        SELECT c.customer_id, c.name, c.age, c.gender, c.city,
               coalesce(a.n, 0) AS total_orders,
               CAST(coalesce(a.spent, 0) AS DECIMAL(20,2)) AS total_spent,
               CAST(coalesce(a.spent, 0) * 100 AS HUGEINT) AS cents,
               coalesce(a.valued, 0) AS valued,
               coalesce(a.last_order, c.signup_date) AS last_order_date,
               CAST(coalesce(DATE '2025-07-01' - coalesce(a.last_order, c.signup_date), 0) AS INTEGER) AS days_since_last_order,
               CASE WHEN DATE '2025-07-01' - coalesce(a.last_order, c.signup_date) > 90 THEN 1 ELSE 0 END AS churn
        FROM cust c LEFT JOIN agg a ON a.customer_id = c.customer_id
    ), score AS (
        SELECT * FROM churn_predictions
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prediction_date DESC) = 1
    )
    , t AS (
        SELECT sum(f.total_spent) AS total,
               sum(f.total_spent) FILTER (WHERE s.churn_prediction = 1) AS churning,
               CAST(coalesce(sum(f.total_spent) FILTER (WHERE s.churn_prediction = 1), 0) * 100 AS HUGEINT) AS churn_cents,
               CAST(sum(f.total_spent) FILTER (WHERE s.customer_id IS NOT NULL) * 100 AS HUGEINT) AS scored_cents
        FROM feat f LEFT JOIN score s ON s.customer_id = f.customer_id
    )
    SELECT 'Total Revenue' AS metric, CAST(total AS DECIMAL(22,2)) AS amount FROM t
    UNION ALL
    SELECT 'Revenue from Churning Customers', CAST(churning AS DECIMAL(22,2)) FROM t
    UNION ALL
    SELECT 'Percentage at Risk',
           CAST(sign(churn_cents) * sign(scored_cents) * ((20000 * abs(churn_cents) + abs(scored_cents)) // (2 * NULLIF(abs(scored_cents), 0))) AS DECIMAL(38,0)) * 0.01
    FROM t
) AS result
