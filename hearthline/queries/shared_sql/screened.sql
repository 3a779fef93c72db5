-- The overall fences, and the clean sales with their outlier flags.
{{sales}}, {{measures}},
fences AS (SELECT metric, {{quartile_fences}} FROM measures GROUP BY metric),
screened AS (
    SELECT sales.*,
        coalesce(closeprice NOT BETWEEN p.lower_fence AND p.upper_fence, false)
            AS closeprice_outlier_flag,
        coalesce(livingarea NOT BETWEEN a.lower_fence AND a.upper_fence, false)
            AS livingarea_outlier_flag,
        coalesce(daysonmarket NOT BETWEEN d.lower_fence AND d.upper_fence, false)
            AS daysonmarket_outlier_flag,
        NOT (closeprice_outlier_flag OR livingarea_outlier_flag OR daysonmarket_outlier_flag) AS kept
    FROM sales
    JOIN fences p ON p.metric = 'closeprice'
    JOIN fences a ON a.metric = 'livingarea'
    JOIN fences d ON d.metric = 'daysonmarket'
)
