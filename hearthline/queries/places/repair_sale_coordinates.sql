WITH known AS (
    SELECT latitude, longitude, {{address_key}}
    FROM (FROM sold_history UNION ALL BY NAME FROM listing_history)
    WHERE latitude BETWEEN 32 AND 43 AND longitude BETWEEN -125 AND -114
),
addresses AS (
    SELECT address, postal_code, [median(latitude), median(longitude)] AS address_center
    FROM (SELECT DISTINCT * FROM known WHERE has_address) GROUP BY ALL
),
areas AS (
    SELECT postal_code, [median(latitude), median(longitude)] AS area_center
    FROM (SELECT DISTINCT postal_code, latitude, longitude FROM known WHERE postal_code != '')
    GROUP BY ALL
),
tried AS (
    SELECT listingkey, closedate,
        [[latitude, longitude], [latitude, -longitude], [longitude, latitude], address_center,
            area_center] AS points,
        list_position([p[1] BETWEEN 32 AND 43 AND p[2] BETWEEN -125 AND -114 FOR p IN points], true)
            AS choice
    FROM (SELECT *, {{address_key}} FROM sold_history WHERE propertytype = 'Residential')
    LEFT JOIN addresses USING (address, postal_code) LEFT JOIN areas USING (postal_code)
)
SELECT listingkey, closedate,
    coalesce(['given', 'sign', 'swapped', 'address', 'postalcode'][choice], 'none') AS coordinate_source,
    points[choice][1] AS latitude, points[choice][2] AS longitude
FROM tried
