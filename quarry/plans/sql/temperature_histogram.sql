WITH
-- include: weather_clean,
st AS (SELECT min(dry_bulb_temp_c) AS lo, max(dry_bulb_temp_c) AS hi FROM weather_clean),
b AS (
    SELECT station,
           CAST(len(list_filter([lo + i * (hi - lo) / 10 FOR i IN range(1, 10)],
                                lambda e: e <= dry_bulb_temp_c)) AS INTEGER) AS bin
    FROM weather_clean, st
), cnt AS (SELECT station, bin, count(*) AS n FROM b GROUP BY ALL),
tot AS (SELECT station, count(*) AS t FROM weather_clean GROUP BY 1),
grid AS (SELECT t.station, CAST(g.range AS INTEGER) AS bin, t.t FROM tot t, range(10) g)
SELECT g.station, g.bin, lo + g.bin * (hi - lo) / 10 AS lower, lo + (g.bin + 1) * (hi - lo) / 10 AS upper,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / g.t AS share
FROM grid g CROSS JOIN st LEFT JOIN cnt c USING (station, bin)
