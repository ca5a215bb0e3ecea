SELECT room_id, host_id, room_type, neighborhood, reviews, overall_satisfaction, accommodates,
       bedrooms, price, latitude, longitude, last_modified
FROM (
    SELECT *, row_number() OVER (PARTITION BY room_id
                                 ORDER BY last_modified DESC, price DESC, reviews DESC) AS rn
    FROM (SELECT DISTINCT * FROM listings)
) WHERE rn = 1
