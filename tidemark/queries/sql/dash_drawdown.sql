SELECT symbol, date, max_drawdown_30d, rank() OVER (ORDER BY max_drawdown_30d) AS risk_rank FROM {{dash_latest}}
