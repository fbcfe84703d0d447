-- The latest complete row of each transaction.
SELECT * FROM {{complete_sales}}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, record_id DESC) = 1
