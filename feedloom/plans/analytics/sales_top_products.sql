WITH products AS (
    SELECT timezone('UTC', timestamp)::DATE AS sale_date, product_id,
        sum(quantity)::BIGINT AS units, count(*) AS transactions, count(DISTINCT user_id) AS buyers
    FROM {{clean_sales}}
    GROUP BY ALL
)
SELECT sale_date,
    (row_number() OVER (PARTITION BY sale_date ORDER BY units DESC, product_id))::INT AS position,
    product_id, units, transactions, buyers
FROM products
QUALIFY position <= 10
