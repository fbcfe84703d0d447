SELECT source, count(msg_offset) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (outcome = 'dead_letter') AS dead_letters,
    count(*) FILTER (outcome = 'incomplete') AS incomplete,
    count(*) FILTER (outcome = 'usable') AS usable,
    max(timestamp) FILTER (outcome = 'usable') AS newest_event
FROM (VALUES ('web'), ('sales'), ('social')) AS sources(source)
LEFT JOIN {{message_outcomes}} USING (source)
GROUP BY source
