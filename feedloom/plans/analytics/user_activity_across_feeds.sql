WITH buyers AS (
    SELECT user_id, count(*) AS transactions, count(DISTINCT product_id) AS products,
        min(timestamp) AS first_sale, max(timestamp) AS last_sale
    FROM {{clean_sales}} GROUP BY user_id
), authors AS (
    SELECT user_id, count(*) AS posts, min(timestamp) AS first_post, max(timestamp) AS last_post
    FROM {{clean_social}} GROUP BY user_id
)
SELECT user_id, coalesce(transactions, 0) AS transactions, coalesce(products, 0) AS products,
    coalesce(posts, 0) AS posts, least(first_sale, first_post) AS first_seen, last_sale, last_post
FROM buyers FULL JOIN authors USING (user_id)
