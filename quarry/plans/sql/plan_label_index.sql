WITH
-- include: subscriber_snapshot,
sizes AS (SELECT subscriber_type, count(*) AS n FROM subscriber_snapshot GROUP BY 1)
SELECT subscriber_type,
       CAST(row_number() OVER (ORDER BY n DESC, subscriber_type) - 1 AS INTEGER) AS label_index, n
FROM sizes
