-- uses: export_rows
SELECT
    fact_id, f.user_pseudo_id, event_timestamp,
    f.user_id AS old_user_id,
    a.account AS user_id,
    f.user_id IS DISTINCT FROM a.account AS changed
FROM event_facts f
JOIN (
    SELECT user_pseudo_id, max(user_id) AS account
    FROM (SELECT user_pseudo_id, user_id FROM event_facts UNION SELECT user_pseudo_id, user_id_param FROM export_rows)
    GROUP BY ALL
) a ON f.user_pseudo_id IS NOT DISTINCT FROM a.user_pseudo_id
