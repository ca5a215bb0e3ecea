SELECT column_name, data_type FROM (
    SELECT 'minstay' AS column_name, 'double' AS data_type, count(minstay) FILTER (WHERE NOT isnan(minstay)) AS present FROM listings
    UNION ALL SELECT 'neighborhood', 'string', count(neighborhood) FROM listings
    UNION ALL SELECT 'overall_satisfaction', 'double', count(overall_satisfaction) FILTER (WHERE NOT isnan(overall_satisfaction)) FROM listings
    UNION ALL SELECT 'bedrooms', 'double', count(bedrooms) FILTER (WHERE NOT isnan(bedrooms)) FROM listings
    UNION ALL SELECT 'price', 'double', count(price) FILTER (WHERE NOT isnan(price)) FROM listings
) WHERE present = 0
