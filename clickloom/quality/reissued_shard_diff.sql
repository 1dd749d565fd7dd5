WITH per_row AS (
    SELECT shard_day, text, sum(1 - is_new) AS old_copies, sum(is_new) AS new_copies
    FROM (
        SELECT shard_day, to_json(r)::TEXT AS text, 0 AS is_new FROM raw_events r
        UNION ALL SELECT shard_day, to_json(r)::TEXT, 1 FROM reissued_events r
    )
    GROUP BY ALL
)
SELECT
    shard_day,
    sum(old_copies)::BIGINT AS old_rows,
    sum(new_copies)::BIGINT AS new_rows,
    sum(least(old_copies, new_copies))::BIGINT AS unchanged,
    sum(greatest(old_copies - new_copies, 0))::BIGINT AS removed,
    sum(greatest(new_copies - old_copies, 0))::BIGINT AS added
FROM per_row
GROUP BY ALL
HAVING new_rows > 0
