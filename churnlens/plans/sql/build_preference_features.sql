-- Seasons and products that each customer prefers.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1), ids AS (SELECT DISTINCT customer_id FROM customers
), season AS (
    SELECT customer_id, avg(CAST(quarter(order_date) = 1 AS INTEGER)) AS q1_share, avg(CAST(quarter(order_date) = 2 AS INTEGER)) AS q2_share, avg(CAST(quarter(order_date) = 3 AS INTEGER)) AS q3_share, avg(CAST(quarter(order_date) = 4 AS INTEGER)) AS q4_share FROM cur GROUP BY 1
), bought AS (
    SELECT DISTINCT o.customer_id, o.order_id, o.order_date, p.product_id, lower(trim(p.category)) AS category
    FROM order_lines l JOIN products p USING (product_id) JOIN cur o ON o.order_id = l.order_id
), per AS (SELECT customer_id, category, count(DISTINCT order_id) AS n, max(order_date) AS latest FROM bought GROUP BY 1, 2
), top AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, latest DESC, category) = 1
), cnt AS (
    SELECT customer_id, count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories, count(DISTINCT order_id) AS orders FROM bought GROUP BY 1
)
SELECT i.customer_id, q1_share, q2_share, q3_share, q4_share, coalesce(products, 0) AS distinct_products,
       coalesce(categories, 0) AS distinct_categories, t.category AS top_category, t.n / c.orders AS top_category_share
FROM ids i LEFT JOIN season s USING (customer_id) LEFT JOIN cnt c USING (customer_id) LEFT JOIN top t USING (customer_id)
