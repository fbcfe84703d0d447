SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (timestamp, user_id, product_id, price, quantity, currency)) AS versions,
    concat_ws(',',
        if(count(DISTINCT timestamp) > 1, 'timestamp', NULL),
        if(count(DISTINCT user_id) > 1, 'user_id', NULL),
        if(count(DISTINCT product_id) > 1, 'product_id', NULL),
        if(count(DISTINCT price) > 1, 'price', NULL),
        if(count(DISTINCT quantity) > 1, 'quantity', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL)) AS differing_fields,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM {{complete_sales}}
GROUP BY transaction_id
HAVING count(*) > 1
