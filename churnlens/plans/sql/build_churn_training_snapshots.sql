-- Customers as known at each month end, and whether they stayed away in the 90 days after it.
WITH ends AS (SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS as_of FROM range(DATE '2024-07-01', DATE '2025-04-02', INTERVAL 1 MONTH) t(d)
), cust AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
), known AS (
    SELECT e.as_of, o.* FROM ends e JOIN shop_orders o ON o.ingested_at < e.as_of + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY e.as_of, o.order_id ORDER BY o.ingested_at DESC) = 1
), tot AS (
    SELECT as_of, customer_id, count(*) AS n, sum(order_value) AS s, count(order_value) AS v, max(order_date) AS last_order
    FROM known WHERE order_date <= as_of AND customer_id IS NOT NULL GROUP BY 1, 2
), snap AS (
    SELECT e.as_of, c.customer_id, c.age, c.gender, c.city, coalesce(t.n, 0) AS total_orders,
           CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS total_spent, coalesce(t.s / nullif(t.v, 0), 0.0) AS avg_order_value,
           CAST(e.as_of - coalesce(t.last_order, c.signup_date) AS INTEGER) AS days_since_last_order
    FROM ends e JOIN cust c ON c.signup_date <= e.as_of
    LEFT JOIN tot t ON t.as_of = e.as_of AND t.customer_id = c.customer_id
), cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)
SELECT s.*, CAST(NOT EXISTS (
    SELECT 1 FROM cur o WHERE o.customer_id = s.customer_id AND o.order_date > s.as_of AND o.order_date <= s.as_of + 90) AS INTEGER) AS churned_next
FROM snap s
