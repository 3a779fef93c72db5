WITH {{pairs}}
SELECT year(closedate)::INT AS year,
    (strftime(closedate, '%Y%m%d')::INT - strftime(previous_date, '%Y%m%d')::INT) // 10000 AS held_years,
    count(*) AS resale_count, avg((closeprice < previous_price)::INT) AS loss_share,
    median(resale_ratio) AS median_resale_ratio
FROM pairs GROUP BY ALL
