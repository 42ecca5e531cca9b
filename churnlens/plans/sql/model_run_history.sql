-- Per model type: logged runs, best accuracy, and the latest run's id, accuracy and AUC from its notes.
WITH latest AS (
    SELECT * FROM model_runs
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY training_date DESC, model_id DESC) = 1
), g AS (
    SELECT model_name, count(*) AS runs, max(accuracy) AS best_accuracy FROM model_runs GROUP BY 1
)
SELECT g.model_name, g.runs, g.best_accuracy, l.model_id AS latest_model_id, l.accuracy AS latest_accuracy,
       TRY_CAST(NULLIF(trim(regexp_extract(l.notes, 'ROC-AUC: ([^,]*)', 1)), '') AS DECIMAL(5,4)) AS latest_auc
FROM g JOIN latest l USING (model_name)
