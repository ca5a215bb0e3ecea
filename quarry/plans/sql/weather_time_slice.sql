WITH
-- include: weather_readings
SELECT CAST(row_number() OVER (ORDER BY observed_at, station) AS BIGINT) AS seq, station,
       observed_at, dry_bulb_temp_c
FROM weather_readings
WHERE observed_at > TIMESTAMP '2024-03-01 00:00:00' AND observed_at <= TIMESTAMP '2024-03-08 00:00:00'
  AND dry_bulb_temp_c IS NOT NULL
