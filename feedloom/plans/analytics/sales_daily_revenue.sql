SELECT timezone('UTC', timestamp)::DATE AS sale_date, currency, count(*) AS transactions,
    sum(quantity)::BIGINT AS units,
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS gross,
    coalesce(sum(-amount) FILTER (isfinite(amount) AND amount < 0), 0) AS refunds,
    count(*) FILTER (NOT isfinite(amount)) AS bad_amounts
FROM {{clean_topic_sales}}
GROUP BY ALL
