WITH
-- include: labelled_predictions
SELECT model_version, count(*) AS n,
       avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS error_rate,
       sqrt(avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END)
            * (1 - avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END)) / count(*)) AS std_error,
       CASE WHEN count(*) FILTER (WHERE y_true = 0 OR y_pred = 0) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE y_true = 0 AND y_pred = 0))
                 / (count(*) FILTER (WHERE y_true = 0 OR y_pred = 0)) END AS jaccard_0,
       CASE WHEN count(*) FILTER (WHERE y_true = 1 OR y_pred = 1) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE y_true = 1 AND y_pred = 1))
                 / (count(*) FILTER (WHERE y_true = 1 OR y_pred = 1)) END AS jaccard_1
FROM labelled_predictions GROUP BY model_version
