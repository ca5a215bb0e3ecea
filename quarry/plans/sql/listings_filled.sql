WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY last_modified DESC, price DESC, reviews DESC) AS r
  FROM listings),
cur AS (SELECT * FROM ranked WHERE r = 1),
mid AS (SELECT median(bedrooms) AS b, median(overall_satisfaction) AS s FROM cur)
SELECT room_id, room_type, coalesce(neighborhood, 'missing') AS neighborhood, reviews,
       coalesce(overall_satisfaction, s) AS overall_satisfaction, accommodates,
       coalesce(bedrooms, b) AS bedrooms, price, latitude, longitude,
       (bedrooms IS NULL)::int + (overall_satisfaction IS NULL)::int + (neighborhood IS NULL)::int AS filled
FROM cur, mid
