-- Pairs of products that occur in one order.
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products)
), one AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, orders_together / a.n AS confidence_a_to_b, orders_together / b.n AS confidence_b_to_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN one a ON a.product_id = product_a JOIN one b ON b.product_id = product_b
