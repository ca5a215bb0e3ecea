WITH
-- include: weather_clean,
g AS (SELECT min(dry_bulb_temp_c) AS lo, max(dry_bulb_temp_c) AS hi FROM weather_clean),
st AS (
    SELECT station, count(*) AS n, stddev_samp(dry_bulb_temp_c) AS s FROM weather_clean GROUP BY 1
    HAVING count(*) >= 2 AND stddev_samp(dry_bulb_temp_c) > 0
), pts AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 49 AS x FROM g, range(50))
SELECT st.station, p.point, p.x,
       sum(exp(-0.5 * pow((p.x - v.dry_bulb_temp_c) / (s * pow(n, -0.2)), 2)) / sqrt(2 * pi()))
         / (n * s * pow(n, -0.2)) AS density
FROM st JOIN weather_clean v USING (station) CROSS JOIN pts p
GROUP BY st.station, p.point, p.x, n, s
