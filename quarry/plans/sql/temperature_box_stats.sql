WITH
-- include: weather_clean,
q AS (
    SELECT station, count(*) AS n, quantile_cont(dry_bulb_temp_c, 0.25) AS q1,
           quantile_cont(dry_bulb_temp_c, 0.5) AS median, quantile_cont(dry_bulb_temp_c, 0.75) AS q3
    FROM weather_clean GROUP BY 1
), w AS (
    SELECT q.station, min(v.dry_bulb_temp_c) FILTER (WHERE v.dry_bulb_temp_c >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
           max(v.dry_bulb_temp_c) FILTER (WHERE v.dry_bulb_temp_c <= q3 + 1.5 * (q3 - q1)) AS whisker_high
    FROM q JOIN weather_clean v USING (station) GROUP BY 1
), o AS (
    SELECT w.station, count(*) FILTER (WHERE v.dry_bulb_temp_c < whisker_low OR v.dry_bulb_temp_c > whisker_high) AS outliers
    FROM w JOIN weather_clean v USING (station) GROUP BY 1
)
SELECT q.station, n, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high, outliers
FROM q JOIN w USING (station) JOIN o USING (station)
