-- The mean mortgage rate of each month.
monthly AS (
    SELECT strftime(observation_date, '%Y-%m') AS rate_month, avg(rate_30yr_fixed) AS rate_30yr_fixed
    FROM mortgage_rates GROUP BY ALL
)
