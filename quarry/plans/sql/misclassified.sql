WITH
-- include: labelled_predictions
SELECT CAST(row_number() OVER (ORDER BY logged_at, unique_id) AS INTEGER) AS rank, unique_id,
       logged_at, y_true, y_pred, proba_churn, model_version
FROM labelled_predictions WHERE y_pred <> y_true
ORDER BY logged_at, unique_id LIMIT 4
