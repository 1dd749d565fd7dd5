SELECT
    shard_day,
    count(*) AS flat_rows,
    count(geo_city) AS with_city,
    count(device_category) AS with_category,
    count(geo_continent) AS with_continent,
    count(device_language) AS with_language
FROM (
    SELECT * FROM flat_events
    UNION ALL BY NAME
    SELECT
        shard_day, geo.city AS geo_city, device.category AS device_category,
        unnest(range(greatest(len(event_params), 1))) AS entry
    FROM raw_events
)
GROUP BY ALL
