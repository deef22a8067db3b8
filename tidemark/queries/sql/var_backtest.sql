WITH days AS (
    SELECT *, count(log_return_1d) OVER (PARTITION BY asset_id ORDER BY date) AS returns FROM {{compute_features}}
), counted AS (
    -- The constant is the standard normal distribution's first percentile.
    SELECT today.asset_id, count(*) AS days,
        count(*) FILTER (today.log_return_1d < -2.326347874040841 * eve.volatility_30d) AS breaches
    FROM days AS today JOIN days AS eve ON today.asset_id = eve.asset_id AND today.date = eve.date + 1
    WHERE eve.returns >= 30
    GROUP BY ALL
)
-- The constant is the 95th percentile of the chi-squared distribution with one degree of freedom.
SELECT *, breaches / days AS breach_rate,
    2 * (
        if(breaches > 0, breaches * ln(breach_rate / 0.01), 0)
        + if(breaches < days, (days - breaches) * ln((1 - breach_rate) / 0.99), 0)
    ) AS likelihood_ratio,
    likelihood_ratio > 3.841458820694124 AS rejected
FROM counted
