-- Row count of every shop table as stored.
SELECT 'customers' AS table_name, count(*) AS record_count FROM customers
UNION ALL
SELECT 'products' AS table_name, count(*) AS record_count FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS record_count FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS record_count FROM order_lines
UNION ALL
SELECT 'customer_activity' AS table_name, count(*) AS record_count FROM customer_activity
UNION ALL
SELECT 'churn_predictions' AS table_name, count(*) AS record_count FROM churn_predictions
UNION ALL
SELECT 'model_runs' AS table_name, count(*) AS record_count FROM model_runs
