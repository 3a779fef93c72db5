-- One row per clean sale and screened metric.
measures AS (
    SELECT listingkey, closedate, countyorparish, extracted_at,
        unnest(['closeprice', 'livingarea', 'daysonmarket']) AS metric,
        unnest([closeprice, livingarea, daysonmarket]) AS value
    FROM sales
)
