WITH history AS (
    SELECT * EXCLUDE (record_id) FROM {{clean_sales}}
), applied AS (
    SELECT change.*,
        CASE WHEN history.arrived_at IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM {{clean_topic_sales}} AS change LEFT JOIN history USING (transaction_id)
    WHERE history.arrived_at IS NULL OR change.arrived_at >= history.arrived_at
)
SELECT * FROM applied
UNION ALL SELECT *, 'unchanged' FROM history ANTI JOIN applied USING (transaction_id)
