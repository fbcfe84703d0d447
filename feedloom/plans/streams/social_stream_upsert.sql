SELECT timestamp, post_id, user_id, trim(text, ' ') AS text, source,
    lower(coalesce(lang, 'en')) AS lang, broker_ts, count(*) OVER (PARTITION BY post_id) AS copies
FROM {{parsed_social}}
WHERE timestamp IS NOT NULL AND post_id IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
