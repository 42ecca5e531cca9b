-- Predicted churn rate per city and mean spend of its predicted churners.
SELECT CAST(city AS VARCHAR) AS city,
       CAST(total_customers AS BIGINT) AS total_customers,
       CAST(churned_customers AS BIGINT) AS churned_customers,
       CAST(churn_rate_pct AS DECIMAL(5,2)) AS churn_rate_pct,
       CAST(avg_value_at_risk AS DECIMAL(20,2)) AS avg_value_at_risk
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
    , g AS (
        SELECT f.city, count(*) AS total_customers,
               count(*) FILTER (WHERE s.churn_prediction = 1) AS churned_customers,
               CAST(sum(f.total_spent) FILTER (WHERE s.churn_prediction = 1) * 100 AS HUGEINT) AS risk_cents
        FROM feat f JOIN score s ON s.customer_id = f.customer_id
        GROUP BY 1
    )
    SELECT city, total_customers, churned_customers,
           CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DECIMAL(38,0)) * 0.01 AS churn_rate_pct,
           CAST(sign(risk_cents) * ((2 * abs(risk_cents) + churned_customers) // (2 * NULLIF(churned_customers, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_value_at_risk
    FROM g
) AS result
