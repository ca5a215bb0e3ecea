WITH
-- include: weather_readings,
r AS (
    SELECT station, observed_at,
        min(wind_speed) OVER w AS min_wind_speed, max(wind_speed) OVER w AS max_wind_speed,
        min(wind_direction) OVER w AS min_wind_direction, max(wind_direction) OVER w AS max_wind_direction,
        min(station_pressure) OVER w AS min_station_pressure, max(station_pressure) OVER w AS max_station_pressure,
        min(precip) OVER w AS min_precip, max(precip) OVER w AS max_precip,
        min(relative_humidity) OVER w AS min_relative_humidity, max(relative_humidity) OVER w AS max_relative_humidity,
        min(dry_bulb_temp_c) OVER w AS min_dry_bulb_temp_c, max(dry_bulb_temp_c) OVER w AS max_dry_bulb_temp_c
    FROM weather_readings
    WINDOW w AS (PARTITION BY station ORDER BY observed_at ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)
)
SELECT * FROM r
WHERE min_wind_speed IS NOT NULL AND min_wind_direction IS NOT NULL
  AND min_station_pressure IS NOT NULL AND min_precip IS NOT NULL
  AND min_relative_humidity IS NOT NULL AND min_dry_bulb_temp_c IS NOT NULL
