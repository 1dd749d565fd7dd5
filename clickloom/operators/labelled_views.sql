-- The page views of `facts` with the labels that their readers showed that day.
SELECT
    * EXCLUDE (user_company, is_pro_user_flag),
    event_date_parsed AS event_day,
    user_company AS own_company,
    if(user_pseudo_id IS NULL, user_company, max(user_company) OVER visit_day) AS company,
    if(user_pseudo_id IS NULL, is_pro_user_flag, max(is_pro_user_flag) OVER visit_day) AS flag
FROM facts
WINDOW visit_day AS (PARTITION BY user_pseudo_id, event_date_parsed)
QUALIFY event_name = 'page_view'
