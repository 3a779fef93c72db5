SELECT listingkey, latitude, longitude, {{coast_miles}} AS distance_to_coast_miles
FROM listing_history home
