-- Each current order's recorded value beside the list-price value of its lines.
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
), lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1
), per AS (
    SELECT l.order_id, sum(l.quantity * p.price) AS line_value, count(DISTINCT l.order_item_id) AS line_count
    FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
    GROUP BY 1
)
SELECT o.order_id, o.order_value, CAST(per.line_value AS DECIMAL(22,2)) AS line_value,
       coalesce(per.line_count, 0) AS line_count,
       CAST(o.order_value - per.line_value AS DECIMAL(23,2)) AS difference
FROM cur o LEFT JOIN per ON per.order_id = o.order_id
