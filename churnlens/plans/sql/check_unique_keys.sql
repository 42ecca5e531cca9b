-- Null keys, surplus rows and repeated values per primary or unique key.
SELECT CAST(table_name AS VARCHAR) AS table_name,
       CAST(key_column AS VARCHAR) AS key_column,
       CAST(null_keys AS BIGINT) AS null_keys,
       CAST(surplus_rows AS BIGINT) AS surplus_rows,
       CAST(repeated_values AS BIGINT) AS repeated_values
FROM (
    SELECT 'customers' AS table_name, 'customer_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY 1)
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT product_id AS k, count(*) AS n FROM products GROUP BY 1)
    UNION ALL
    SELECT 'shop_orders' AS table_name, 'order_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT order_id AS k, count(*) AS n FROM shop_orders GROUP BY 1)
    UNION ALL
    SELECT 'order_lines' AS table_name, 'order_item_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT order_item_id AS k, count(*) AS n FROM order_lines GROUP BY 1)
    UNION ALL
    SELECT 'customer_activity' AS table_name, 'activity_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT activity_id AS k, count(*) AS n FROM customer_activity GROUP BY 1)
    UNION ALL
    SELECT 'customer_activity' AS table_name, 'customer_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT customer_id AS k, count(*) AS n FROM customer_activity GROUP BY 1)
    UNION ALL
    SELECT 'churn_predictions' AS table_name, 'customer_id' AS key_column,
           coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
           coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS surplus_rows,
           count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_values
    FROM (SELECT customer_id AS k, count(*) AS n FROM churn_predictions GROUP BY 1)
) AS result
