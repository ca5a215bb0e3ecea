WITH
-- include: subscriber_snapshot,
s AS (SELECT * FROM subscriber_snapshot WHERE country_name IS NOT NULL),
grid AS (
    SELECT c.country_name, p.subscriber_type, st.is_subscriber
    FROM (SELECT DISTINCT country_name FROM s) c,
         (SELECT DISTINCT subscriber_type FROM s) p,
         (SELECT 0 AS is_subscriber UNION ALL SELECT 1) st
), cnt AS (
    SELECT country_name, subscriber_type, is_subscriber, count(*) AS n FROM s GROUP BY ALL
), tot AS (SELECT country_name, count(*) AS t FROM s GROUP BY 1)
SELECT g.country_name, g.subscriber_type, CAST(g.is_subscriber AS INTEGER) AS is_subscriber,
       coalesce(cnt.n, 0) AS n, coalesce(cnt.n, 0) / tot.t AS share_in_country
FROM grid g
LEFT JOIN cnt USING (country_name, subscriber_type, is_subscriber)
JOIN tot USING (country_name)
