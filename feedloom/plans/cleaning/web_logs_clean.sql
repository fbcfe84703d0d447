SELECT * FROM {{clean_web}}
