WITH
-- include: prediction_log_parse,
o AS (
    SELECT unique_id, logged_at, model_version,
           lag(model_version) OVER (ORDER BY logged_at, unique_id) AS previous_version,
           row_number() OVER (ORDER BY logged_at, unique_id) AS rn
    FROM prediction_log_parse
)
SELECT unique_id, logged_at, previous_version, model_version FROM o
WHERE rn = 1 OR previous_version IS DISTINCT FROM model_version
