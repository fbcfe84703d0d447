-- The latest complete row of each post.
SELECT * REPLACE (trim(text, ' ') AS text, lower(coalesce(lang, 'en')) AS lang)
FROM social_posts
WHERE timestamp IS NOT NULL AND post_id IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived_at DESC, record_id DESC) = 1
