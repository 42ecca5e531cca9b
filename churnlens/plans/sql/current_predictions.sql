-- The current churn score per customer: the latest scoring run's row.
WITH score AS (
    SELECT * FROM churn_predictions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY prediction_date DESC) = 1
)
SELECT customer_id, churn_prediction, churn_probability, prediction_date FROM score
