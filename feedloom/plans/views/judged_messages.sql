-- Every message with its JSON object, the typed fields that fit, and its dead-letter reason.
WITH texts AS (
    SELECT *, decode(msg_value) AS raw_payload FROM {{messages}}
), documents AS (
    -- DuckDB lets a trailing comma pass, which JSON doesn't.
    SELECT *, CASE WHEN json_valid(raw_payload) AND NOT regexp_matches(
            regexp_replace(raw_payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
        THEN raw_payload::JSON END AS doc
    FROM texts
), typed AS (
    SELECT *,
        CASE
            WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try(to_timestamp((doc ->> '$.timestamp')::BIGINT))
            WHEN regexp_matches(doc ->> '$.timestamp', '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$')
                THEN try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ)
        END AS timestamp,
        CASE WHEN json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.status' AS INT) END AS status,
        CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.quantity' AS INT) END AS quantity,
        CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (doc ->> '$.price') = 'NaN'
            THEN try_cast(doc ->> '$.price' AS DOUBLE) END AS price
    FROM documents
)
SELECT *,
    CASE
        WHEN raw_payload IS NULL THEN 'null_payload'
        WHEN regexp_full_match(raw_payload, '[ \t\r\n]*') THEN 'blank_payload'
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN json_type(doc) <> 'OBJECT'
            OR (timestamp IS NULL AND (doc ->> '$.timestamp') IS NOT NULL)
            OR (source = 'web' AND status IS NULL AND (doc ->> '$.status') IS NOT NULL)
            OR (source = 'sales' AND price IS NULL AND (doc ->> '$.price') IS NOT NULL)
            OR (source = 'sales' AND quantity IS NULL AND (doc ->> '$.quantity') IS NOT NULL)
            THEN 'schema_mismatch'
    END AS reason
FROM typed
