WITH
-- include: subscriber_snapshot,
e AS (
    SELECT list_sort(list_distinct(quantile_cont(CAST(num_streams AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS edges
    FROM subscriber_snapshot
), b AS (
    SELECT least(len(list_filter(edges[2:], lambda x: x < num_streams)), greatest(len(edges) - 1, 1) - 1) AS bin,
           is_subscriber
    FROM subscriber_snapshot, e
), g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(5), e WHERE range < greatest(len(edges) - 1, 1))
SELECT g.bin, edges[g.bin + 1] AS lower, edges[least(g.bin + 1, len(edges) - 1) + 1] AS upper,
       count(b.bin) AS customers, count(b.bin) FILTER (WHERE b.is_subscriber = 0) AS churned,
       CASE WHEN count(b.bin) = 0 THEN NULL
            ELSE (count(b.bin) FILTER (WHERE b.is_subscriber = 0)) / count(b.bin) END AS churn_rate
FROM g CROSS JOIN e LEFT JOIN b ON g.bin = b.bin
GROUP BY g.bin, edges
