-- Line revenue, units and orders per (order month, category as stored).
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1
)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * p.price) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT l.order_id) AS orders
FROM lines l JOIN cur o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2
