-- Unrounded total spend of customers currently predicted to churn.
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
SELECT CAST(sum(f.total_spent) AS DECIMAL(22,2)) AS total_spent
FROM feat f WHERE f.customer_id IN (SELECT customer_id FROM score WHERE churn_prediction = 1)
