WITH
-- include: neighbourhood_venue_profile,
r AS (
    SELECT neighborhood, category,
           row_number() OVER (PARTITION BY neighborhood ORDER BY share DESC, category COLLATE "C") AS rank
    FROM neighbourhood_venue_profile
)
SELECT neighborhood,
       max(category) FILTER (WHERE rank = 1) AS cat_1, max(category) FILTER (WHERE rank = 2) AS cat_2,
       max(category) FILTER (WHERE rank = 3) AS cat_3, max(category) FILTER (WHERE rank = 4) AS cat_4,
       max(category) FILTER (WHERE rank = 5) AS cat_5, max(category) FILTER (WHERE rank = 6) AS cat_6,
       max(category) FILTER (WHERE rank = 7) AS cat_7, max(category) FILTER (WHERE rank = 8) AS cat_8,
       max(category) FILTER (WHERE rank = 9) AS cat_9, max(category) FILTER (WHERE rank = 10) AS cat_10
FROM r GROUP BY neighborhood
