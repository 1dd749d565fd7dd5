-- `merged_events` with the traffic of their sessions and the accounts of their visitors.
SELECT
    * EXCLUDE (source, medium, campaign),
    source AS own_source,
    medium AS own_medium,
    campaign AS own_campaign,
    coalesce(source, arg_max(source, (event_timestamp, source)) OVER so_far) AS source,
    coalesce(medium, arg_max(medium, (event_timestamp, medium)) OVER so_far) AS medium,
    coalesce(campaign, arg_max(campaign, (event_timestamp, campaign)) OVER so_far) AS campaign,
    max(user_id_param) OVER visitor AS user_id
FROM merged_events
WINDOW
    visitor AS (PARTITION BY user_pseudo_id),
    so_far AS (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp)
