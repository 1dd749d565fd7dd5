-- uses: export_rows as input, dated_rows as delivered, merged_events, attributed_events
SELECT
    event_day, platform, field,
    count(*) AS events,
    count(*) FILTER (own IS NOT NULL) AS logged,
    count(*) FILTER (own IS NULL AND filled IS NOT NULL) AS inherited,
    count(*) FILTER (filled IS NULL) AS missing
FROM (
    SELECT
        event_day, platform,
        unnest(['source', 'medium', 'campaign']) AS field,
        unnest([own_source, own_medium, own_campaign]) AS own,
        unnest([source, medium, campaign]) AS filled
    FROM attributed_events
)
GROUP BY ALL
