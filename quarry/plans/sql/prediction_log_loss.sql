WITH
-- include: labelled_predictions
SELECT model_version, count(*) AS n,
       avg(CASE WHEN y_true = 1 THEN -ln(least(greatest(proba_churn, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(proba_churn, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM labelled_predictions WHERE proba_churn IS NOT NULL GROUP BY model_version
