-- Predicted churners with spend, recency and probability, tiered by risk.
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(name AS VARCHAR) AS name,
       CAST(city AS VARCHAR) AS city,
       CAST(gender AS VARCHAR) AS gender,
       CAST(age AS INTEGER) AS age,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_spent AS DECIMAL(20,2)) AS total_spent,
       CAST(avg_order_value AS DECIMAL(20,2)) AS avg_order_value,
       CAST(days_since_last_order AS INTEGER) AS days_since_last_order,
       CAST(churn_probability AS DECIMAL(5,4)) AS churn_probability,
       CAST(prediction_date AS TIMESTAMP) AS prediction_date,
       CAST(risk_level AS VARCHAR) AS risk_level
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
    SELECT f.customer_id, f.name, f.city, f.gender, f.age, f.total_orders, f.total_spent,
           coalesce(CAST(sign(f.cents) * ((2 * abs(f.cents) + f.valued) // (2 * NULLIF(f.valued, 0))) AS DECIMAL(38,0)) * 0.01, 0) AS avg_order_value,
           f.days_since_last_order, s.churn_probability, s.prediction_date,
           CASE WHEN s.churn_probability >= 0.80 THEN 'Critical Risk'
                WHEN s.churn_probability >= 0.60 THEN 'High Risk'
                ELSE 'Medium Risk' END AS risk_level
    FROM feat f JOIN score s ON s.customer_id = f.customer_id
    WHERE s.churn_prediction = 1
) AS result
