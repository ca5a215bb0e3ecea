WITH
-- include: subscriber_snapshot
SELECT country_name, subscriber_type, count(*) AS customers,
       count(*) FILTER (WHERE is_subscriber = 0) AS churned,
       count(*) FILTER (WHERE is_subscriber = 0) / count(*) AS churn_rate,
       avg(num_streams) AS mean_streams
FROM subscriber_snapshot
WHERE country_name IS NOT NULL
GROUP BY country_name, subscriber_type
