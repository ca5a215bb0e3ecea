WITH
-- include: subscriber_snapshot,
sizes AS (SELECT subscriber_type, count(*) AS size FROM subscriber_snapshot GROUP BY 1)
SELECT CAST(count(*) AS INTEGER) AS classes, min(size) AS min_size, max(size) AS max_size,
       avg(size) AS mean_size, stddev_samp(size) AS std_size,
       max(size) / min(size) AS ratio
FROM sizes
