WITH visitors AS (
    SELECT
        min(event_date_parsed) FILTER (event_name = 'page_view') AS entry_day,
        min(event_timestamp) FILTER (event_name = 'page_view') AS viewed_at,
        list(event_timestamp) FILTER (event_name = 'paywall_view') AS paywalls,
        list(event_timestamp) FILTER (event_name = 'begin_checkout') AS checkouts,
        list(event_timestamp) FILTER (event_name = 'purchase') AS purchases
    FROM event_facts
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
),
at_paywall AS (SELECT *, list_min([t FOR t IN paywalls IF t >= viewed_at]) AS paywall_at FROM visitors),
at_checkout AS (SELECT *, list_min([t FOR t IN checkouts IF t >= paywall_at]) AS checkout_at FROM at_paywall),
at_purchase AS (SELECT *, list_min([t FOR t IN purchases IF t >= checkout_at]) AS purchase_at FROM at_checkout)
SELECT
    entry_day,
    count(*) AS viewed,
    count(paywall_at) AS saw_paywall,
    count(checkout_at) AS began_checkout,
    count(purchase_at) AS purchased
FROM at_purchase
WHERE entry_day IS NOT NULL
GROUP BY ALL
