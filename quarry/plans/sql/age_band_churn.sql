WITH
-- include: subscriber_snapshot,
s AS (SELECT * FROM subscriber_snapshot WHERE age IS NOT NULL),
st AS (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM s),
b AS (
    SELECT CASE WHEN age <= lo + 1 * (hi - lo) / 3 THEN 0
                WHEN age <= lo + 2 * (hi - lo) / 3 THEN 1 ELSE 2 END AS band, is_subscriber
    FROM s, st
), g AS (SELECT range::INT AS band FROM range(3))
SELECT g.band, lo + g.band * (hi - lo) / 3 AS lower, lo + (g.band + 1) * (hi - lo) / 3 AS upper,
       count(b.band) AS customers,
       count(b.band) FILTER (WHERE b.is_subscriber = 0) AS churned,
       CASE WHEN count(b.band) = 0 THEN NULL
            ELSE (count(b.band) FILTER (WHERE b.is_subscriber = 0)) / count(b.band) END AS churn_rate
FROM g CROSS JOIN st LEFT JOIN b ON g.band = b.band
GROUP BY g.band, lo, hi
