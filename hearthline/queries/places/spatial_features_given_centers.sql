WITH {{panel}}
SELECT listingkey, latitude, longitude, yrmo, price_per_sqft, micro_neighborhood_id,
    price_momentum_lag1, {{coast_miles}} AS distance_to_coast_miles
FROM labelled home LEFT JOIN panel USING (micro_neighborhood_id, yrmo)
