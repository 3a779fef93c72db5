WITH {{panel}},
moves AS (
    SELECT yrmo, micro_neighborhood_id::BIGINT AS center_id, sale_count,
        mean_price_per_sqft / price_momentum_lag1 AS level_ratio
    FROM panel WHERE level_ratio IS NOT NULL
)
SELECT yrmo,
    (row_number() OVER (PARTITION BY yrmo ORDER BY round(level_ratio, 9) DESC, center_id))::INT
        AS mover_rank,
    center_id, sale_count, level_ratio
FROM moves QUALIFY mover_rank <= 10
