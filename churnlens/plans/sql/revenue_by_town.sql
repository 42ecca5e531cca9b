-- Customers, buyers, orders and revenue per town, folding case, accent and white-space variants of city names.
SELECT CAST(town AS VARCHAR) AS town,
       CAST(spellings AS BIGINT) AS spellings,
       CAST(customers AS BIGINT) AS customers,
       CAST(buyers AS BIGINT) AS buyers,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), agg AS (
        SELECT customer_id, count(*) AS n, sum(order_value) AS spent
        FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
    ), prof AS (
        SELECT c.city, coalesce(a.n, 0) AS n, a.spent,
               lower(strip_accents(trim(regexp_replace(c.city, '\s+', ' ', 'g')))) AS k
        FROM cust c LEFT JOIN agg a ON a.customer_id = c.customer_id
    ), per AS (
        SELECT k, city, count(*) AS customers, count(*) FILTER (WHERE n > 0) AS buyers, sum(n) AS orders, sum(spent) AS revenue
        FROM prof GROUP BY k, city
    ), named AS (
        SELECT k, city AS name FROM per
        QUALIFY row_number() OVER (PARTITION BY k ORDER BY customers DESC, city) = 1
    )
    SELECT trim(regexp_replace(n.name, '\s+', ' ', 'g')) AS town, count(p.city) AS spellings, sum(p.customers) AS customers,
           sum(p.buyers) AS buyers, sum(p.orders) AS total_orders, CAST(sum(p.revenue) AS DECIMAL(20,2)) AS total_revenue
    FROM per p JOIN named n ON n.k IS NOT DISTINCT FROM p.k
    GROUP BY n.k, n.name
) AS result
