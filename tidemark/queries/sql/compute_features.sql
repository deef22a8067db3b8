WITH prices AS {{stage_prices}}, sentiment AS {{stage_sentiment}}
SELECT * FROM {{wide_fact}}
