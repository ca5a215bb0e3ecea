WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY last_modified DESC, price DESC, reviews DESC) AS r
  FROM listings)
SELECT host_id, count(*) AS listings, avg(price) AS mean_price, avg(overall_satisfaction) AS mean_satisfaction
FROM cur WHERE r = 1 GROUP BY host_id
