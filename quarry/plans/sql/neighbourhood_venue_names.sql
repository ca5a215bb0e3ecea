WITH
-- include: venue_items_flat,
resp AS (
    SELECT neighborhood, response_id, requested_at, count(*) AS venues,
           string_agg(venue_name, ', ' ORDER BY item_pos) AS names
    FROM venue_items_flat GROUP BY ALL
)
SELECT neighborhood, response_id, CAST(venues AS INTEGER) AS venues, names FROM (
    SELECT *, row_number() OVER (PARTITION BY neighborhood ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM resp) WHERE rn = 1
