WITH
-- include: weather_readings
SELECT * FROM weather_readings
WHERE wind_speed IS NOT NULL AND wind_speed <> 0 AND wind_direction IS NOT NULL
  AND station_pressure IS NOT NULL AND precip IS NOT NULL AND relative_humidity IS NOT NULL
  AND dry_bulb_temp_c IS NOT NULL AND pressure_tendency IS NOT NULL
