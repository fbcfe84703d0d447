SELECT * FROM {{clean_social}}
