-- The aggregates of a segment summary.
count(*) AS sale_count,
round_even(avg(closeprice) * 100, 0) / 100 AS mean_closeprice,
round_even(avg(price_per_sqft) * 100, 0) / 100 AS mean_price_per_sqft,
round_even(avg(price_ratio) * 100, 0) / 100 AS mean_price_ratio,
round_even(avg(listing_to_contract_days) * 100, 0) / 100 AS mean_listing_to_contract_days
