-- Count and share of current scores per predicted class.
SELECT CAST(churn_prediction AS INTEGER) AS churn_prediction,
       CAST(prediction_label AS VARCHAR) AS prediction_label,
       CAST(customer_count AS BIGINT) AS customer_count,
       CAST(percentage AS DECIMAL(5,2)) AS percentage
FROM (
    WITH score AS (
        SELECT * FROM churn_predictions
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prediction_date DESC) = 1
    )
    , g AS (SELECT churn_prediction, count(*) AS n FROM score GROUP BY 1)
    SELECT churn_prediction,
           CASE WHEN churn_prediction = 1 THEN 'Likely to Churn' ELSE 'Active/Retained' END AS prediction_label,
           n AS customer_count,
           CAST((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DECIMAL(38,0)) * 0.01 AS percentage
    FROM g
) AS result
