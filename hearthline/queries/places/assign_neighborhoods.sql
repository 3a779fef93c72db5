SELECT listingkey, latitude, longitude, {{nearest_center}}::VARCHAR AS micro_neighborhood_id
FROM listing_history home
