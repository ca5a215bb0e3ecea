WITH typed AS (
    SELECT unique_id, query,
           CASE WHEN regexp_matches(timestamp, '^\s*[0-9]+(\.[0-9]+)?\s*$')
                THEN CAST(floor(CAST(trim(timestamp) AS DECIMAL(38, 12)) * 1000000) AS BIGINT)
           END AS micros,
           coalesce(CASE WHEN json_valid(query) THEN json_type(query) END = 'OBJECT', false) AS is_obj,
           TRY_CAST(regexp_extract(y_pred, '\[\s*(\d)\s*\]', 1) AS INTEGER) AS y_pred,
           TRY_CAST(regexp_extract(y_proba, '^\[\[\s*(\S+)\s+(\S+)\s*\]\]$', 2) AS DOUBLE) AS proba_churn,
           model_version,
           CAST(split_part(runtime, ':', 1) AS INTEGER) * 3600
             + CAST(split_part(runtime, ':', 2) AS INTEGER) * 60
             + CAST(split_part(runtime, ':', 3) AS INTEGER) AS runtime_s
    FROM prediction_log
), valid AS (
    SELECT *, make_timestamp(micros) AS logged_at,
           row_number() OVER (PARTITION BY unique_id ORDER BY micros, query) AS rn
    FROM typed WHERE micros IS NOT NULL AND is_obj
)
SELECT unique_id, logged_at, CAST(year(logged_at) AS INTEGER) AS year,
       CAST(month(logged_at) AS INTEGER) AS month, y_pred, proba_churn,
       json_extract_string(query, '$.country') AS country,
       TRY_CAST(json_extract_string(query, '$.age') AS INTEGER) AS age,
       json_extract_string(query, '$.subscriber_type') AS subscriber_type,
       TRY_CAST(json_extract_string(query, '$.num_streams') AS INTEGER) AS num_streams,
       model_version, runtime_s
FROM valid WHERE rn = 1
