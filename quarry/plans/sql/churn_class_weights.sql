WITH
-- include: subscriber_snapshot,
c AS (SELECT CAST(1 - is_subscriber AS INTEGER) AS churn, count(*) AS n_class
      FROM subscriber_snapshot GROUP BY 1)
SELECT churn, n_class, (SELECT sum(n_class) FROM c) / ((SELECT count(*) FROM c) * n_class) AS weight
FROM c
