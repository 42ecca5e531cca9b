-- Units, revenue, sold-product count and average prices per category as stored.
SELECT CAST(category AS VARCHAR) AS category,
       CAST(products_in_category AS BIGINT) AS products_in_category,
       CAST(total_units_sold AS BIGINT) AS total_units_sold,
       CAST(category_revenue AS DECIMAL(22,2)) AS category_revenue,
       CAST(avg_product_price AS DECIMAL(20,2)) AS avg_product_price,
       CAST(avg_revenue_per_unit AS DECIMAL(20,2)) AS avg_revenue_per_unit
FROM (
    WITH lines AS (
        SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1
    ), g AS (
        SELECT p.category,
               count(DISTINCT p.product_id) AS products_in_category,
               sum(l.quantity) AS units,
               sum(l.quantity * p.price) AS revenue,
               CAST(sum(l.quantity * p.price) * 100 AS HUGEINT) AS rev_cents,
               CAST(sum(p.price) * 100 AS HUGEINT) AS price_cents,
               count(p.price) AS priced
        FROM lines l JOIN products p ON l.product_id = p.product_id
        GROUP BY 1
    )
    SELECT category, products_in_category, units AS total_units_sold,
           CAST(revenue AS DECIMAL(22,2)) AS category_revenue,
           CAST(sign(price_cents) * ((2 * abs(price_cents) + priced) // (2 * NULLIF(priced, 0))) AS DECIMAL(38,0)) * 0.01 AS avg_product_price,
           CAST(sign(rev_cents) * sign(units) * ((2 * abs(rev_cents) + abs(units)) // (2 * NULLIF(abs(units), 0))) AS DECIMAL(38,0)) * 0.01 AS avg_revenue_per_unit
    FROM g
) AS result
