WITH m AS (
    SELECT 'subscribers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'last_name' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE last_name IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'first_name' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE first_name IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'dob' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE dob IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'city' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE city IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'state' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE state IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'country_id' AS column_name, 'bigint' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE country_id IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'subscribers' AS table_name, 'gender' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM subscribers) AS row_count, (SELECT count(*) FILTER (WHERE gender IS NULL) FROM subscribers) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'room_id' AS column_name, 'bigint' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE room_id IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'host_id' AS column_name, 'bigint' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE host_id IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'room_type' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE room_type IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'neighborhood' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE neighborhood IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'reviews' AS column_name, 'int' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE reviews IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'overall_satisfaction' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE overall_satisfaction IS NULL OR isnan(overall_satisfaction)) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'accommodates' AS column_name, 'int' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE accommodates IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'bedrooms' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE bedrooms IS NULL OR isnan(bedrooms)) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'price' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'minstay' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE minstay IS NULL OR isnan(minstay)) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'latitude' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'longitude' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM listings) AS missing
    UNION ALL
    SELECT 'listings' AS table_name, 'last_modified' AS column_name, 'timestamp_ntz' AS data_type,
           (SELECT count(*) FROM listings) AS row_count, (SELECT count(*) FILTER (WHERE last_modified IS NULL) FROM listings) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'station' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE station IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'observed_at' AS column_name, 'timestamp_ntz' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE observed_at IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_wind_speed' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_wind_speed IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_wind_direction' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_wind_direction IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_station_pressure' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_station_pressure IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_precip' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_precip IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_relative_humidity' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_relative_humidity IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_dry_bulb_temp_c' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_dry_bulb_temp_c IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'hourly_pressure_tendency' AS column_name, 'int' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE hourly_pressure_tendency IS NULL) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'weather_hourly' AS table_name, 'elevation' AS column_name, 'double' AS data_type,
           (SELECT count(*) FROM weather_hourly) AS row_count, (SELECT count(*) FILTER (WHERE elevation IS NULL OR isnan(elevation)) FROM weather_hourly) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'unique_id' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE unique_id IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'timestamp' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE timestamp IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'y_pred' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE y_pred IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'y_proba' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE y_proba IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'query' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE query IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'x_shape' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE x_shape IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'model_version' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE model_version IS NULL) FROM prediction_log) AS missing
    UNION ALL
    SELECT 'prediction_log' AS table_name, 'runtime' AS column_name, 'string' AS data_type,
           (SELECT count(*) FROM prediction_log) AS row_count, (SELECT count(*) FILTER (WHERE runtime IS NULL) FROM prediction_log) AS missing
)
SELECT table_name, column_name, data_type, row_count, missing, missing / row_count AS missing_share,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name) AS INTEGER) AS rank
FROM m
