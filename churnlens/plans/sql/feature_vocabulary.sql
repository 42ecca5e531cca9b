-- Ordered names of the model inputs: five numeric inputs, then one per gender value and per city value.
WITH cust AS (
    SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), names AS (
    SELECT 0 AS grp, 0 AS k, 'age' AS feature_name
    UNION ALL SELECT 0, 1, 'total_orders'
    UNION ALL SELECT 0, 2, 'total_spent'
    UNION ALL SELECT 0, 3, 'avg_order_value'
    UNION ALL SELECT 0, 4, 'days_since_last_order'
    UNION ALL SELECT 1, row_number() OVER (ORDER BY g), 'gender_' || g FROM (SELECT DISTINCT gender AS g FROM cust WHERE gender IS NOT NULL)
    UNION ALL SELECT 2, row_number() OVER (ORDER BY c), 'city_' || c FROM (SELECT DISTINCT city AS c FROM cust WHERE city IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY grp, k) - 1 AS INTEGER) AS position, feature_name FROM names
