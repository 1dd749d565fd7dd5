-- uses: stored_facts as facts, labelled_views
SELECT
    fact_id, event_day, user_pseudo_id, event_timestamp, page_url_clean, own_company,
    ifnull(company, 'N/A') AS user_company,
    ifnull(flag, 'false') AS is_pro_user_flag
FROM labelled_views
