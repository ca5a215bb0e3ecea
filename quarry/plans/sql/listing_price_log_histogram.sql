WITH
-- include: listings_current,
p AS (SELECT room_type, sign(price) * ln(1 + abs(price)) AS v FROM listings_current WHERE price IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi FROM p),
b AS (
    SELECT room_type, CAST(len(list_filter([lo + i * (hi - lo) / 10 FOR i IN range(1, 10)],
                                           lambda e: e <= v)) AS INTEGER) AS bin
    FROM p, st
), c AS (SELECT room_type, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT DISTINCT p.room_type, CAST(r.range AS INTEGER) AS bin FROM p, range(10) r)
SELECT g.room_type, g.bin, lo + g.bin * (hi - lo) / 10 AS lower, lo + (g.bin + 1) * (hi - lo) / 10 AS upper,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN st LEFT JOIN c USING (room_type, bin)
