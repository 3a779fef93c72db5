WITH {{screened}},
own AS (
    SELECT countyorparish, metric, {{quartile_fences}} FROM measures GROUP BY countyorparish, metric
)
SELECT countyorparish, metric, count(value) AS value_count, own.lower_fence, own.upper_fence,
    count(*) FILTER (value NOT BETWEEN own.lower_fence AND own.upper_fence) AS county_outliers,
    count(*) FILTER (value NOT BETWEEN fences.lower_fence AND fences.upper_fence) AS global_outliers
FROM measures JOIN own USING (countyorparish, metric) JOIN fences USING (metric)
GROUP BY ALL
