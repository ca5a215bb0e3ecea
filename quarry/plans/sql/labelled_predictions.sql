WITH
-- include: prediction_log_parse,
latest AS (
    SELECT unique_id, y_true FROM (
        SELECT unique_id, y_true,
               row_number() OVER (PARTITION BY unique_id ORDER BY observed_at DESC, y_true DESC) AS rn
        FROM outcomes) WHERE rn = 1
)
SELECT p.*, l.y_true FROM prediction_log_parse p JOIN latest l USING (unique_id)
