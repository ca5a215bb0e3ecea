WITH
-- include: labelled_predictions,
levels AS (
    SELECT DISTINCT model_version, y_true AS cls FROM labelled_predictions
    UNION SELECT DISTINCT model_version, y_pred FROM labelled_predictions
), pc AS (
    SELECT l.model_version, l.cls,
           count(*) FILTER (WHERE p.y_true = l.cls AND p.y_pred = l.cls) AS tp,
           count(*) FILTER (WHERE p.y_true <> l.cls AND p.y_pred = l.cls) AS fp,
           count(*) FILTER (WHERE p.y_true = l.cls AND p.y_pred <> l.cls) AS fn,
           count(*) FILTER (WHERE p.y_true = l.cls) AS support
    FROM levels l JOIN labelled_predictions p ON l.model_version = p.model_version
    GROUP BY l.model_version, l.cls
), per AS (
    SELECT model_version, CAST(cls AS VARCHAR) AS label,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
           support, tp, fp, fn
    FROM pc
), per_f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM per
), tot AS (
    SELECT model_version, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn, sum(support) AS support,
           avg(precision) AS ma_p, avg(recall) AS ma_r, avg(f1) AS ma_f,
           sum(precision * support) / sum(support) AS w_p, sum(recall * support) / sum(support) AS w_r,
           sum(f1 * support) / sum(support) AS w_f
    FROM per_f GROUP BY model_version
), micro AS (
    SELECT model_version, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r, support FROM tot
)
SELECT model_version, label, precision, recall, f1, support FROM per_f
UNION ALL
SELECT model_version, 'micro', p, r, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END, support
FROM micro
UNION ALL SELECT model_version, 'macro', ma_p, ma_r, ma_f, support FROM tot
UNION ALL SELECT model_version, 'weighted', w_p, w_r, w_f, support FROM tot
