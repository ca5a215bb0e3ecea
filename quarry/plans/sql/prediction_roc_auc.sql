WITH
-- include: labelled_predictions,
s AS (SELECT * FROM labelled_predictions WHERE proba_churn IS NOT NULL),
pairs AS (
    SELECT p.model_version,
           sum(CASE WHEN p.proba_churn > n.proba_churn THEN 1.0
                    WHEN p.proba_churn = n.proba_churn THEN 0.5 ELSE 0.0 END) AS u
    FROM s p JOIN s n ON p.model_version = n.model_version AND p.y_true = 1 AND n.y_true <> 1
    GROUP BY p.model_version
), cnt AS (
    SELECT model_version, count(*) FILTER (WHERE y_true = 1) AS n_pos,
           count(*) FILTER (WHERE y_true <> 1) AS n_neg FROM s GROUP BY 1
)
SELECT c.model_version, c.n_pos, c.n_neg, p.u / (c.n_pos * c.n_neg) AS auc
FROM cnt c JOIN pairs p USING (model_version) WHERE c.n_pos > 0 AND c.n_neg > 0
