WITH {{sales}}
SELECT listingkey, latitude, longitude, nearest[2] AS point_id,
    round_even(nearest[1] * 100, 0) / 100 AS shore_miles
FROM (SELECT *, (SELECT min(({{miles}}, point_id)) FROM shore_points other) AS nearest FROM sales home)
