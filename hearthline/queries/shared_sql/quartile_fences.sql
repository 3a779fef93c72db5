-- The quartiles of "value" and the fences beyond them.
quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
