WITH
-- include: labelled_predictions,
levels AS (
    SELECT DISTINCT model_version, y_true AS l FROM labelled_predictions
    UNION SELECT DISTINCT model_version, y_pred FROM labelled_predictions
), grid AS (
    SELECT a.model_version, a.l AS y_true, b.l AS y_pred
    FROM levels a JOIN levels b ON a.model_version = b.model_version
), cnt AS (
    SELECT model_version, y_true, y_pred, count(*) AS n FROM labelled_predictions GROUP BY ALL
), tot AS (SELECT model_version, y_true, count(*) AS t FROM labelled_predictions GROUP BY ALL)
SELECT g.model_version, g.y_true, g.y_pred, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / t.t AS share_of_true
FROM grid g LEFT JOIN cnt c USING (model_version, y_true, y_pred)
LEFT JOIN tot t USING (model_version, y_true)
