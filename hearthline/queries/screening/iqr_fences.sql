WITH {{screened}}
SELECT metric, count(value) AS value_count, p25, p75, lower_fence, upper_fence,
    count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM (SELECT unnest(['closeprice', 'livingarea', 'daysonmarket']) AS metric)
LEFT JOIN fences USING (metric) LEFT JOIN measures USING (metric)
GROUP BY ALL
