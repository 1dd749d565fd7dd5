SELECT event_date_parsed AS event_day, user_pseudo_id, max(COLUMNS(['user_company', 'is_pro_user_flag']))
FROM event_facts
WHERE coalesce(user_company, is_pro_user_flag) IS NOT NULL
GROUP BY ALL
