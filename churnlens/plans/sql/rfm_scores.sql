-- Scores by the share of buyers with a strictly worse value, so equal values score equally.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1), m AS (
    SELECT customer_id, CAST(DATE '2025-07-01' - max(order_date) AS INTEGER) AS recency_days, count(*) AS frequency,
           CAST(coalesce(sum(order_value), 0) AS DECIMAL(20,2)) AS monetary
    FROM cur WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY 1
), w AS (
    SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
           rank() OVER (ORDER BY frequency) - 1 AS f, rank() OVER (ORDER BY monetary) - 1 AS s
    FROM m
)
SELECT customer_id, recency_days, frequency, monetary, CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency_score, CAST(1 + 5 * s // n AS INTEGER) AS monetary_score
FROM w
