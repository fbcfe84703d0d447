SELECT source, partition_id, msg_offset, broker_ts, decode(msg_value) AS raw_payload
FROM {{messages}} JOIN {{positions}} USING (source, partition_id)
WHERE msg_offset >= next_offset
