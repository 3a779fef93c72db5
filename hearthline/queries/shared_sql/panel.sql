-- The clean sales with their neighborhood, and each neighborhood's monthly price level.
{{sales}},
labelled AS (SELECT *, {{nearest_center}}::VARCHAR AS micro_neighborhood_id FROM sales home),
panel AS (
    SELECT micro_neighborhood_id, yrmo, count(*) AS sale_count,
        avg(price_per_sqft) AS mean_price_per_sqft,
        lag(avg(price_per_sqft)) OVER (PARTITION BY micro_neighborhood_id ORDER BY yrmo)
            AS price_momentum_lag1
    FROM labelled WHERE yrmo IS NOT NULL GROUP BY micro_neighborhood_id, yrmo
)
