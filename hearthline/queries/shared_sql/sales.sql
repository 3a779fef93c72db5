-- The clean sales with their metrics.
sales AS (
    SELECT *, {{metrics}} FROM sold_history WHERE propertytype = 'Residential' AND {{is_valid}}
)
