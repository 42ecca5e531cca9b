-- The 15 best sellers by line revenue, grouped by (name, category, price) as stored.
SELECT CAST(product_name AS VARCHAR) AS product_name,
       CAST(category AS VARCHAR) AS category,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(total_units_sold AS BIGINT) AS total_units_sold,
       CAST(product_revenue AS DECIMAL(22,2)) AS product_revenue,
       CAST(number_of_orders AS BIGINT) AS number_of_orders,
       CAST(avg_quantity_per_order AS DECIMAL(20,2)) AS avg_quantity_per_order
FROM (
    WITH lines AS (
        SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1
    ), g AS (
        SELECT p.product_name, p.category, p.price AS unit_price,
               sum(l.quantity) AS total_units_sold,
               sum(l.quantity * p.price) AS product_revenue,
               count(DISTINCT l.order_id) AS number_of_orders,
               count(l.quantity) AS qlines
        FROM lines l JOIN products p ON l.product_id = p.product_id
        GROUP BY 1, 2, 3
    )
    SELECT product_name, category, unit_price, total_units_sold,
           CAST(product_revenue AS DECIMAL(22,2)) AS product_revenue, number_of_orders,
           CAST(sign(total_units_sold) * ((200 * abs(total_units_sold) + qlines) // (2 * NULLIF(qlines, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_quantity_per_order
    FROM g
    ORDER BY product_revenue DESC NULLS FIRST, product_name, category, unit_price
    LIMIT 15
) AS result
