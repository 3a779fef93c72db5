WITH {{sales}}, {{measures}},
fences AS (
    SELECT metric, {{quartile_fences}} FROM measures WHERE extracted_at < '2025-01-01' GROUP BY metric
)
SELECT listingkey, closedate, metric, value AS metric_value,
    if(value < lower_fence, lower_fence, upper_fence) AS fence
FROM measures JOIN fences USING (metric)
WHERE extracted_at >= '2025-01-01' AND value NOT BETWEEN lower_fence AND upper_fence
