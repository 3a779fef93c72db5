SELECT observation_date AS date, rate_30yr_fixed FROM mortgage_rates
