-- Type, non-null count and row count per feature column.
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
SELECT 'customer_id' AS column_name, 'bigint' AS data_type, count(customer_id) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'age' AS column_name, 'int' AS data_type, count(age) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, count(gender) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'city' AS column_name, 'string' AS data_type, count(city) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'total_orders' AS column_name, 'bigint' AS data_type, count(total_orders) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'total_spent' AS column_name, 'decimal(20,2)' AS data_type, count(total_spent) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'avg_order_value' AS column_name, 'double' AS data_type, count(avg_order_value) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'last_order_date' AS column_name, 'date' AS data_type, count(last_order_date) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'days_since_last_order' AS column_name, 'int' AS data_type, count(days_since_last_order) AS non_null, count(*) AS rows FROM feat
UNION ALL
SELECT 'churn' AS column_name, 'int' AS data_type, count(churn) AS non_null, count(*) AS rows FROM feat
