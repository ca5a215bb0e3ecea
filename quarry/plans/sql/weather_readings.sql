SELECT station, observed_at,
       TRY_CAST(trim(hourly_wind_speed) AS DOUBLE) AS wind_speed,
       TRY_CAST(trim(hourly_wind_direction) AS DOUBLE) AS wind_direction,
       TRY_CAST(trim(replace(replace(hourly_station_pressure, 's', ''), ',', '')) AS DOUBLE) AS station_pressure,
       TRY_CAST(trim(replace(replace(hourly_precip, 's', ''), ',', '')) AS DOUBLE) AS precip,
       TRY_CAST(trim(replace(hourly_relative_humidity, '*', '')) AS DOUBLE) AS relative_humidity,
       TRY_CAST(trim(replace(hourly_dry_bulb_temp_c, '*', '')) AS DOUBLE) AS dry_bulb_temp_c,
       hourly_pressure_tendency AS pressure_tendency, elevation
FROM (SELECT DISTINCT * FROM weather_hourly)
