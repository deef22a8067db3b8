SELECT * EXCLUDE (job_name) FROM {{sentiment_entries}}
