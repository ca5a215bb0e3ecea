WITH
-- include: venue_items_flat,
latest AS (
    SELECT neighborhood, venue_id, category FROM (
        SELECT *, row_number() OVER (PARTITION BY neighborhood, venue_id
                                     ORDER BY requested_at DESC, response_id DESC, item_pos) AS rn
        FROM venue_items_flat) WHERE rn = 1
), c AS (
    SELECT neighborhood, category, count(*) AS venues FROM latest
    WHERE category IS NOT NULL GROUP BY ALL
)
SELECT neighborhood, category, venues, venues / sum(venues) OVER (PARTITION BY neighborhood) AS share
FROM c
