WITH
-- include: prediction_log_parse
SELECT year, month, count(*) AS row_count, min(logged_at) AS first_at, max(logged_at) AS last_at,
       list_sort(list(DISTINCT model_version)) AS versions
FROM prediction_log_parse GROUP BY year, month
