-- The id of the stored center nearest to the row called "home".
(
    SELECT min((pow(c.latitude - home.latitude, 2) + pow(c.longitude - home.longitude, 2), center_id))[2]
    FROM area_centers c WHERE home.latitude IS NOT NULL AND home.longitude IS NOT NULL
)
