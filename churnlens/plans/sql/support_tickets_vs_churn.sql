-- Churn label rate per support-ticket band of the latest activity snapshot.
SELECT CAST(ticket_band AS VARCHAR) AS ticket_band,
       CAST(customers AS BIGINT) AS customers,
       CAST(churned AS BIGINT) AS churned,
       CAST(churn_rate_pct AS DECIMAL(5,2)) AS churn_rate_pct
FROM (
    WITH cur AS (
        SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
    ), cust AS (
        SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
    ), agg AS (
        SELECT customer_id, count(*) AS n, sum(order_value) AS spent, count(order_value) AS valued,
               max(order_date) AS last_order
        FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
    ), feat AS (
        SELECT c.customer_id, c.name, c.age, c.gender, c.city,
               coalesce(a.n, 0) AS total_orders,
               CAST(coalesce(a.spent, 0) AS DECIMAL(20,2)) AS total_spent,
               CAST(coalesce(a.spent, 0) * 100 AS HUGEINT) AS cents,
               coalesce(a.valued, 0) AS valued,
               coalesce(a.last_order, c.signup_date) AS last_order_date,
               CAST(coalesce(DATE '2025-07-01' - coalesce(a.last_order, c.signup_date), 0) AS INTEGER) AS days_since_last_order,
               CASE WHEN DATE '2025-07-01' - coalesce(a.last_order, c.signup_date) > 90 THEN 1 ELSE 0 END AS churn
        FROM cust c LEFT JOIN agg a ON a.customer_id = c.customer_id
    ), score AS (
        SELECT * FROM churn_predictions
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prediction_date DESC) = 1
    )
    , act AS (
        SELECT * FROM customer_activity
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_login DESC NULLS LAST, activity_id DESC) = 1
    ), g AS (
        SELECT CASE WHEN a.support_tickets IS NULL OR a.support_tickets < 0 THEN 'unknown'
                    WHEN a.support_tickets = 0 THEN '0'
                    WHEN a.support_tickets = 1 THEN '1'
                    WHEN a.support_tickets = 2 THEN '2'
                    WHEN a.support_tickets <= 5 THEN '3-5'
                    ELSE '6+' END AS ticket_band,
               count(*) AS customers, count(*) FILTER (WHERE f.churn = 1) AS churned
        FROM feat f LEFT JOIN act a ON a.customer_id = f.customer_id
        GROUP BY 1
    )
    SELECT ticket_band, customers, churned,
           CAST((20000 * churned + customers) // (2 * customers) AS DECIMAL(38,0)) * 0.01 AS churn_rate_pct
    FROM g
) AS result
