-- Pairwise Pearson correlation of numeric feature columns over rows where both are present.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), cust AS (
    SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), agg AS (
    SELECT customer_id, count(*) AS n, sum(order_value) AS spent, avg(order_value) AS mean_value,
           max(order_date) AS last_order
    FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), feat AS (
    SELECT c.customer_id, c.age, c.gender, c.city,
           coalesce(a.n, 0) AS total_orders,
           CAST(coalesce(a.spent, 0) AS DECIMAL(20,2)) AS total_spent,
           coalesce(a.mean_value, 0) AS avg_order_value,
           coalesce(a.last_order, c.signup_date) AS last_order_date,
           CAST(coalesce(DATE '2025-07-01' - coalesce(a.last_order, c.signup_date), 0) AS INTEGER) AS days_since_last_order,
           CASE WHEN DATE '2025-07-01' - coalesce(a.last_order, c.signup_date) > 90 THEN 1 ELSE 0 END AS churn
    FROM cust c LEFT JOIN agg a ON a.customer_id = c.customer_id
)
SELECT 'age' AS column_a, 'age' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 THEN 1.0 END AS DOUBLE) AS correlation
FROM (SELECT CAST(age AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM feat WHERE age IS NOT NULL AND age IS NOT NULL)
UNION ALL
SELECT 'age' AS column_a, 'total_orders' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(age AS DOUBLE) AS x, CAST(total_orders AS DOUBLE) AS y FROM feat WHERE age IS NOT NULL AND total_orders IS NOT NULL)
UNION ALL
SELECT 'age' AS column_a, 'total_spent' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(age AS DOUBLE) AS x, CAST(total_spent AS DOUBLE) AS y FROM feat WHERE age IS NOT NULL AND total_spent IS NOT NULL)
UNION ALL
SELECT 'age' AS column_a, 'avg_order_value' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(age AS DOUBLE) AS x, CAST(avg_order_value AS DOUBLE) AS y FROM feat WHERE age IS NOT NULL AND avg_order_value IS NOT NULL)
UNION ALL
SELECT 'age' AS column_a, 'days_since_last_order' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(age AS DOUBLE) AS x, CAST(days_since_last_order AS DOUBLE) AS y FROM feat WHERE age IS NOT NULL AND days_since_last_order IS NOT NULL)
UNION ALL
SELECT 'age' AS column_a, 'churn' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(age AS DOUBLE) AS x, CAST(churn AS DOUBLE) AS y FROM feat WHERE age IS NOT NULL AND churn IS NOT NULL)
UNION ALL
SELECT 'total_orders' AS column_a, 'age' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_orders AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM feat WHERE total_orders IS NOT NULL AND age IS NOT NULL)
UNION ALL
SELECT 'total_orders' AS column_a, 'total_orders' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 THEN 1.0 END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_orders AS DOUBLE) AS x, CAST(total_orders AS DOUBLE) AS y FROM feat WHERE total_orders IS NOT NULL AND total_orders IS NOT NULL)
UNION ALL
SELECT 'total_orders' AS column_a, 'total_spent' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_orders AS DOUBLE) AS x, CAST(total_spent AS DOUBLE) AS y FROM feat WHERE total_orders IS NOT NULL AND total_spent IS NOT NULL)
UNION ALL
SELECT 'total_orders' AS column_a, 'avg_order_value' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_orders AS DOUBLE) AS x, CAST(avg_order_value AS DOUBLE) AS y FROM feat WHERE total_orders IS NOT NULL AND avg_order_value IS NOT NULL)
UNION ALL
SELECT 'total_orders' AS column_a, 'days_since_last_order' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_orders AS DOUBLE) AS x, CAST(days_since_last_order AS DOUBLE) AS y FROM feat WHERE total_orders IS NOT NULL AND days_since_last_order IS NOT NULL)
UNION ALL
SELECT 'total_orders' AS column_a, 'churn' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_orders AS DOUBLE) AS x, CAST(churn AS DOUBLE) AS y FROM feat WHERE total_orders IS NOT NULL AND churn IS NOT NULL)
UNION ALL
SELECT 'total_spent' AS column_a, 'age' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_spent AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM feat WHERE total_spent IS NOT NULL AND age IS NOT NULL)
UNION ALL
SELECT 'total_spent' AS column_a, 'total_orders' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_spent AS DOUBLE) AS x, CAST(total_orders AS DOUBLE) AS y FROM feat WHERE total_spent IS NOT NULL AND total_orders IS NOT NULL)
UNION ALL
SELECT 'total_spent' AS column_a, 'total_spent' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 THEN 1.0 END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_spent AS DOUBLE) AS x, CAST(total_spent AS DOUBLE) AS y FROM feat WHERE total_spent IS NOT NULL AND total_spent IS NOT NULL)
UNION ALL
SELECT 'total_spent' AS column_a, 'avg_order_value' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_spent AS DOUBLE) AS x, CAST(avg_order_value AS DOUBLE) AS y FROM feat WHERE total_spent IS NOT NULL AND avg_order_value IS NOT NULL)
UNION ALL
SELECT 'total_spent' AS column_a, 'days_since_last_order' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_spent AS DOUBLE) AS x, CAST(days_since_last_order AS DOUBLE) AS y FROM feat WHERE total_spent IS NOT NULL AND days_since_last_order IS NOT NULL)
UNION ALL
SELECT 'total_spent' AS column_a, 'churn' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(total_spent AS DOUBLE) AS x, CAST(churn AS DOUBLE) AS y FROM feat WHERE total_spent IS NOT NULL AND churn IS NOT NULL)
UNION ALL
SELECT 'avg_order_value' AS column_a, 'age' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(avg_order_value AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM feat WHERE avg_order_value IS NOT NULL AND age IS NOT NULL)
UNION ALL
SELECT 'avg_order_value' AS column_a, 'total_orders' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(avg_order_value AS DOUBLE) AS x, CAST(total_orders AS DOUBLE) AS y FROM feat WHERE avg_order_value IS NOT NULL AND total_orders IS NOT NULL)
UNION ALL
SELECT 'avg_order_value' AS column_a, 'total_spent' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(avg_order_value AS DOUBLE) AS x, CAST(total_spent AS DOUBLE) AS y FROM feat WHERE avg_order_value IS NOT NULL AND total_spent IS NOT NULL)
UNION ALL
SELECT 'avg_order_value' AS column_a, 'avg_order_value' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 THEN 1.0 END AS DOUBLE) AS correlation
FROM (SELECT CAST(avg_order_value AS DOUBLE) AS x, CAST(avg_order_value AS DOUBLE) AS y FROM feat WHERE avg_order_value IS NOT NULL AND avg_order_value IS NOT NULL)
UNION ALL
SELECT 'avg_order_value' AS column_a, 'days_since_last_order' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(avg_order_value AS DOUBLE) AS x, CAST(days_since_last_order AS DOUBLE) AS y FROM feat WHERE avg_order_value IS NOT NULL AND days_since_last_order IS NOT NULL)
UNION ALL
SELECT 'avg_order_value' AS column_a, 'churn' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(avg_order_value AS DOUBLE) AS x, CAST(churn AS DOUBLE) AS y FROM feat WHERE avg_order_value IS NOT NULL AND churn IS NOT NULL)
UNION ALL
SELECT 'days_since_last_order' AS column_a, 'age' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(days_since_last_order AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM feat WHERE days_since_last_order IS NOT NULL AND age IS NOT NULL)
UNION ALL
SELECT 'days_since_last_order' AS column_a, 'total_orders' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(days_since_last_order AS DOUBLE) AS x, CAST(total_orders AS DOUBLE) AS y FROM feat WHERE days_since_last_order IS NOT NULL AND total_orders IS NOT NULL)
UNION ALL
SELECT 'days_since_last_order' AS column_a, 'total_spent' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(days_since_last_order AS DOUBLE) AS x, CAST(total_spent AS DOUBLE) AS y FROM feat WHERE days_since_last_order IS NOT NULL AND total_spent IS NOT NULL)
UNION ALL
SELECT 'days_since_last_order' AS column_a, 'avg_order_value' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(days_since_last_order AS DOUBLE) AS x, CAST(avg_order_value AS DOUBLE) AS y FROM feat WHERE days_since_last_order IS NOT NULL AND avg_order_value IS NOT NULL)
UNION ALL
SELECT 'days_since_last_order' AS column_a, 'days_since_last_order' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 THEN 1.0 END AS DOUBLE) AS correlation
FROM (SELECT CAST(days_since_last_order AS DOUBLE) AS x, CAST(days_since_last_order AS DOUBLE) AS y FROM feat WHERE days_since_last_order IS NOT NULL AND days_since_last_order IS NOT NULL)
UNION ALL
SELECT 'days_since_last_order' AS column_a, 'churn' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(days_since_last_order AS DOUBLE) AS x, CAST(churn AS DOUBLE) AS y FROM feat WHERE days_since_last_order IS NOT NULL AND churn IS NOT NULL)
UNION ALL
SELECT 'churn' AS column_a, 'age' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(churn AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM feat WHERE churn IS NOT NULL AND age IS NOT NULL)
UNION ALL
SELECT 'churn' AS column_a, 'total_orders' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(churn AS DOUBLE) AS x, CAST(total_orders AS DOUBLE) AS y FROM feat WHERE churn IS NOT NULL AND total_orders IS NOT NULL)
UNION ALL
SELECT 'churn' AS column_a, 'total_spent' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(churn AS DOUBLE) AS x, CAST(total_spent AS DOUBLE) AS y FROM feat WHERE churn IS NOT NULL AND total_spent IS NOT NULL)
UNION ALL
SELECT 'churn' AS column_a, 'avg_order_value' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(churn AS DOUBLE) AS x, CAST(avg_order_value AS DOUBLE) AS y FROM feat WHERE churn IS NOT NULL AND avg_order_value IS NOT NULL)
UNION ALL
SELECT 'churn' AS column_a, 'days_since_last_order' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS DOUBLE) AS correlation
FROM (SELECT CAST(churn AS DOUBLE) AS x, CAST(days_since_last_order AS DOUBLE) AS y FROM feat WHERE churn IS NOT NULL AND days_since_last_order IS NOT NULL)
UNION ALL
SELECT 'churn' AS column_a, 'churn' AS column_b, CAST(CASE WHEN stddev_samp(x) > 0 THEN 1.0 END AS DOUBLE) AS correlation
FROM (SELECT CAST(churn AS DOUBLE) AS x, CAST(churn AS DOUBLE) AS y FROM feat WHERE churn IS NOT NULL AND churn IS NOT NULL)
