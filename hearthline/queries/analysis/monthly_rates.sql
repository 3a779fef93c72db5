SELECT strftime(observation_date, '%Y-%m') AS year_month, avg(r.rate_30yr_fixed) AS rate_30yr_fixed,
    count(r.rate_30yr_fixed) AS observation_count
FROM mortgage_rates r WHERE observation_date IS NOT NULL GROUP BY year_month
