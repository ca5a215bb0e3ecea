WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', date)::date AS m FROM streams),
first AS (SELECT customer_id, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS customers FROM first GROUP BY 1),
grid AS (
  SELECT cohort_month, customers, unnest(range(0, datediff('month', cohort_month, (SELECT max(m) FROM active)) + 1))::int AS month_offset
  FROM sizes),
seen AS (
  SELECT cohort_month, datediff('month', cohort_month, m) AS month_offset, count(*) AS active
  FROM active JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, month_offset, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN seen USING (cohort_month, month_offset)
