WITH p AS (SELECT DISTINCT * FROM streams WHERE stream_id IS NOT NULL),
c AS (SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS plays,
             count(DISTINCT customer_id) AS customers FROM p GROUP BY 1)
SELECT weekday, weekday > 3 AS weekend, plays, customers, plays / (SELECT sum(plays) FROM c) AS share
FROM c
