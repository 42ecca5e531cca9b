-- Count, mean, sample std, min, interpolated quartiles and max of numeric feature columns.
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
SELECT 'customer_id' AS column_name, count(customer_id) AS count, avg(CAST(customer_id AS DOUBLE)) AS mean,
       stddev_samp(CAST(customer_id AS DOUBLE)) AS std, min(CAST(customer_id AS DOUBLE)) AS min,
       quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS q75, max(CAST(customer_id AS DOUBLE)) AS max
FROM feat
UNION ALL
SELECT 'age' AS column_name, count(age) AS count, avg(CAST(age AS DOUBLE)) AS mean,
       stddev_samp(CAST(age AS DOUBLE)) AS std, min(CAST(age AS DOUBLE)) AS min,
       quantile_cont(CAST(age AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(age AS DOUBLE), 0.75) AS q75, max(CAST(age AS DOUBLE)) AS max
FROM feat
UNION ALL
SELECT 'total_orders' AS column_name, count(total_orders) AS count, avg(CAST(total_orders AS DOUBLE)) AS mean,
       stddev_samp(CAST(total_orders AS DOUBLE)) AS std, min(CAST(total_orders AS DOUBLE)) AS min,
       quantile_cont(CAST(total_orders AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total_orders AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(total_orders AS DOUBLE), 0.75) AS q75, max(CAST(total_orders AS DOUBLE)) AS max
FROM feat
UNION ALL
SELECT 'total_spent' AS column_name, count(total_spent) AS count, avg(CAST(total_spent AS DOUBLE)) AS mean,
       stddev_samp(CAST(total_spent AS DOUBLE)) AS std, min(CAST(total_spent AS DOUBLE)) AS min,
       quantile_cont(CAST(total_spent AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(total_spent AS DOUBLE), 0.75) AS q75, max(CAST(total_spent AS DOUBLE)) AS max
FROM feat
UNION ALL
SELECT 'avg_order_value' AS column_name, count(avg_order_value) AS count, avg(CAST(avg_order_value AS DOUBLE)) AS mean,
       stddev_samp(CAST(avg_order_value AS DOUBLE)) AS std, min(CAST(avg_order_value AS DOUBLE)) AS min,
       quantile_cont(CAST(avg_order_value AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(avg_order_value AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(avg_order_value AS DOUBLE), 0.75) AS q75, max(CAST(avg_order_value AS DOUBLE)) AS max
FROM feat
UNION ALL
SELECT 'days_since_last_order' AS column_name, count(days_since_last_order) AS count, avg(CAST(days_since_last_order AS DOUBLE)) AS mean,
       stddev_samp(CAST(days_since_last_order AS DOUBLE)) AS std, min(CAST(days_since_last_order AS DOUBLE)) AS min,
       quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.75) AS q75, max(CAST(days_since_last_order AS DOUBLE)) AS max
FROM feat
UNION ALL
SELECT 'churn' AS column_name, count(churn) AS count, avg(CAST(churn AS DOUBLE)) AS mean,
       stddev_samp(CAST(churn AS DOUBLE)) AS std, min(CAST(churn AS DOUBLE)) AS min,
       quantile_cont(CAST(churn AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(churn AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(churn AS DOUBLE), 0.75) AS q75, max(CAST(churn AS DOUBLE)) AS max
FROM feat
