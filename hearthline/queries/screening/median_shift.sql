WITH {{screened}},
medians AS (
    SELECT unnest(['closeprice', 'livingarea', 'daysonmarket']) AS metric,
        unnest([median(closeprice), median(livingarea), median(daysonmarket)]) AS median_before,
        unnest([
            median(closeprice) FILTER (kept), median(livingarea) FILTER (kept),
            median(daysonmarket) FILTER (kept)
        ]) AS median_after
    FROM screened
)
SELECT *,
    round_even((median_after - median_before) / nullif(median_before, 0) * 100 * 100, 0) / 100
        AS percent_change,
    CASE WHEN percent_change = 0 THEN '0.0%' ELSE percent_change::VARCHAR || '%' END
        AS percent_change_text
FROM medians
