-- Orphan rows and distinct orphan values per relationship.
SELECT 'shop_orders.customer_id' AS child, 'customers.customer_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_values
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_lines.order_id' AS child, 'shop_orders.order_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_values
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines.product_id' AS child, 'products.product_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT product_id) AS orphan_values
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'customer_activity.customer_id' AS child, 'customers.customer_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_values
FROM customer_activity WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'churn_predictions.customer_id' AS child, 'customers.customer_id' AS parent,
       count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_values
FROM churn_predictions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
