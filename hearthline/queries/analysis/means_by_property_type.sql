SELECT propertytype, {{rounded_means}}
FROM (SELECT *, {{metrics}} FROM sold_history)
WHERE propertytype IS NOT NULL AND {{is_valid}}
GROUP BY propertytype
