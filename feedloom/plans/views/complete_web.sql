-- The landed requests that have their required fields, whole-row repeats once.
SELECT DISTINCT * FROM web_logs WHERE timestamp IS NOT NULL AND ip IS NOT NULL AND url IS NOT NULL
