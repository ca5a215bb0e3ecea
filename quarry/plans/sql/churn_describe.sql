WITH
-- include: subscriber_snapshot,
long AS (
    SELECT is_subscriber, 'age' AS variable, CAST(age AS DOUBLE) AS v FROM subscriber_snapshot
    UNION ALL
    SELECT is_subscriber, 'num_streams', CAST(num_streams AS DOUBLE) FROM subscriber_snapshot
)
SELECT is_subscriber, variable, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL
GROUP BY is_subscriber, variable
