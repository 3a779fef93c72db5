-- The home of each listing: the lowest key that chains of shared addresses or footprints reach.
keyed AS (
    SELECT listingkey, latitude, longitude, livingarea, {{address_key}}
    FROM listing_history WHERE listingkey IS NOT NULL
),
links AS (
    SELECT a.listingkey AS one, b.listingkey AS other
    FROM keyed a JOIN keyed b USING (address, postal_code) WHERE a.has_address
    UNION
    SELECT a.listingkey, b.listingkey
    FROM keyed a JOIN keyed b USING (latitude, longitude, livingarea)
    WHERE latitude != 0 AND longitude != 0 AND livingarea != 0
),
reach(listingkey, reached) AS (
    SELECT listingkey, listingkey FROM keyed
    UNION
    SELECT listingkey, other FROM reach JOIN links ON one = reached
),
homes AS (
    SELECT listingkey, min(reached) AS home_id, count(*) AS listing_count
    FROM reach GROUP BY listingkey
)
