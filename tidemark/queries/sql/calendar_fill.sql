WITH prices AS {{stage_prices}}, sentiment AS {{stage_sentiment}}, calendar AS (
    SELECT DISTINCT asset_id, least(date + unnest(range(8))::INT, last_date) AS day
    FROM (SELECT *, max(date) OVER (PARTITION BY asset_id) AS last_date FROM prices)
)
SELECT calendar.asset_id, day AS date, close, (day - prices.date)::INT AS close_age_days,
    if(day - sentiment.date <= 7, fear_greed_value, NULL) AS fear_greed,
    if(day - sentiment.date <= 7, day - sentiment.date, NULL)::INT AS sentiment_age_days
FROM calendar
ASOF JOIN prices ON calendar.asset_id = prices.asset_id AND day >= prices.date
ASOF LEFT JOIN sentiment ON day >= sentiment.date
