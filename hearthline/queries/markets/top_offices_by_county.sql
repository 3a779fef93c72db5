WITH {{sales}},
volumes AS (
    SELECT countyorparish, office, count(*) AS sale_count, sum(closeprice) AS dollar_volume,
        dollar_volume / sum(sum(closeprice)) OVER (PARTITION BY countyorparish) AS volume_share
    FROM (SELECT *, {{office}} FROM sales)
    WHERE countyorparish IS NOT NULL AND closeprice IS NOT NULL GROUP BY countyorparish, office
)
SELECT countyorparish,
    (row_number() OVER (PARTITION BY countyorparish ORDER BY dollar_volume DESC, office))::INT
        AS office_rank,
    office, sale_count, dollar_volume, volume_share
FROM volumes WHERE office IS NOT NULL QUALIFY office_rank <= 10
