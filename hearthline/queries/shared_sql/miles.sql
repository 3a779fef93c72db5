-- The haversine distance between the rows called "home" and "other".
2 * 3956 * asin(sqrt(
    pow(sin(radians(other.latitude - home.latitude) / 2), 2)
    + cos(radians(home.latitude)) * cos(radians(other.latitude))
    * pow(sin(radians(other.longitude - home.longitude) / 2), 2)
))
