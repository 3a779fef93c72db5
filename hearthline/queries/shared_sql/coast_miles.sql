-- The distance from the row called "home" to the nearest coastal anchor.
(
    SELECT round_even(min({{miles}}) * 100, 0) / 100
    FROM (
        VALUES (37.7749::DOUBLE, -122.4194::DOUBLE), (36.6002, -121.8947), (34.4208, -119.6982),
            (34.0195, -118.4912), (32.7157, -117.1611)
    ) other(latitude, longitude)
)
