SELECT * EXCLUDE (user_id), max(user_id) AS user_id, count(*) AS copies FROM event_facts GROUP BY ALL
