SELECT * FROM {{latest_price_deliveries}} WHERE close > 0
