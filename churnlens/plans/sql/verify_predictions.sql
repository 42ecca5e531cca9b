-- Records, predicted churners and churn rate of the current scores.
SELECT CAST(total_records AS BIGINT) AS total_records,
       CAST(churned_customers AS BIGINT) AS churned_customers,
       CAST(churn_rate_pct AS DECIMAL(5,2)) AS churn_rate_pct
FROM (
    WITH score AS (
        SELECT * FROM churn_predictions
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prediction_date DESC) = 1
    )
    , t AS (SELECT count(*) AS total_records, count(*) FILTER (WHERE churn_prediction = 1) AS churned_customers FROM score)
    SELECT total_records, churned_customers,
           CAST((20000 * churned_customers + total_records) // (2 * NULLIF(total_records, 0)) AS DECIMAL(38,0)) * 0.01 AS churn_rate_pct
    FROM t
) AS result
