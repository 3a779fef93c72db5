WITH {{sales}},
homes AS (
    SELECT DISTINCT listingkey, closedate, latitude, longitude, price_per_sqft FROM sales
    WHERE listingkey IS NOT NULL AND closedate IS NOT NULL AND price_per_sqft IS NOT NULL
),
comps AS (
    SELECT home.*, other.price_per_sqft AS comp_price, {{miles}} AS miles
    FROM homes home JOIN homes other
        ON other.closedate BETWEEN home.closedate - 180 AND home.closedate - 1
        AND other.listingkey != home.listingkey
    WHERE miles <= 1
    QUALIFY row_number() OVER (
        PARTITION BY home.listingkey, home.closedate, home.latitude, home.longitude, home.price_per_sqft
        ORDER BY miles, other.closedate DESC, other.listingkey, other.price_per_sqft
    ) <= 5
)
SELECT listingkey, closedate, latitude, longitude, price_per_sqft, count(miles)::INT AS comp_count,
    avg(comp_price) AS comp_price_per_sqft, max(miles) AS farthest_miles
FROM homes LEFT JOIN comps USING (listingkey, closedate, latitude, longitude, price_per_sqft)
GROUP BY ALL
