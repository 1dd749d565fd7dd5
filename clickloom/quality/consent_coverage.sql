-- uses: export_rows
SELECT
    shard_day, platform, privacy_info.analytics_storage, privacy_info.ads_storage,
    count(*) AS row_count,
    count(DISTINCT user_pseudo_id) AS visitors,
    count(*) FILTER (user_pseudo_id IS NULL) AS anonymous_rows,
    count(coalesce(user_id, user_id_param)) FILTER (user_pseudo_id IS NULL) AS named_anonymous_rows
FROM export_rows
GROUP BY ALL
