WITH
-- include: weather_clean,
c AS (
    SELECT 'wind_direction' AS column_name, corr(wind_speed, wind_direction) AS r,
           var_pop(wind_direction) AS v, var_pop(wind_speed) AS vy FROM weather_clean
    UNION ALL SELECT 'station_pressure', corr(wind_speed, station_pressure), var_pop(station_pressure), var_pop(wind_speed) FROM weather_clean
    UNION ALL SELECT 'precip', corr(wind_speed, precip), var_pop(precip), var_pop(wind_speed) FROM weather_clean
    UNION ALL SELECT 'relative_humidity', corr(wind_speed, relative_humidity), var_pop(relative_humidity), var_pop(wind_speed) FROM weather_clean
    UNION ALL SELECT 'dry_bulb_temp_c', corr(wind_speed, dry_bulb_temp_c), var_pop(dry_bulb_temp_c), var_pop(wind_speed) FROM weather_clean
    UNION ALL SELECT 'pressure_tendency', corr(wind_speed, CAST(pressure_tendency AS DOUBLE)), var_pop(CAST(pressure_tendency AS DOUBLE)), var_pop(wind_speed) FROM weather_clean
    UNION ALL SELECT 'elevation', corr(wind_speed, elevation), var_pop(elevation), var_pop(wind_speed) FROM weather_clean
), k AS (SELECT column_name, CASE WHEN v = 0 OR vy = 0 THEN NULL ELSE r END AS corr FROM c)
SELECT column_name, corr,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM k
