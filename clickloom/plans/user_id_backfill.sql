-- uses: export_rows
SELECT
    user_pseudo_id, event_timestamp, event_name,
    user_id_param AS own_user_id,
    max(user_id_param) OVER visitor AS user_id,
    if(user_pseudo_id IS NULL, user_id_param, max(user_id_param) OVER visitor) AS safe_user_id
FROM export_rows
WINDOW visitor AS (PARTITION BY user_pseudo_id)
