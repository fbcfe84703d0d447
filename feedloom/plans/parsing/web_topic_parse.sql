SELECT * EXCLUDE (broker_ts) FROM {{parsed_web}}
