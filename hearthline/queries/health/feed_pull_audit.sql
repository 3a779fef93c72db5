WITH {{feed}}
SELECT pull_id, count(*) AS page_count, count(*) FILTER (NOT readable) AS unreadable_pages,
    count(*) FILTER (readable) - count(DISTINCT page_no) FILTER (readable) AS repeated_pages,
    coalesce(sum(json_array_length(document, '$.value')), 0)::BIGINT AS record_count,
    last_no >= 1 AND count(DISTINCT page_no) FILTER (readable AND page_no >= 1) = last_no
        AND count(*) FILTER (page_no = last_no AND '@odata.nextLink' IN json_keys(document)) = 0
        AS is_complete
FROM (SELECT *, max(page_no) OVER (PARTITION BY pull_id) AS last_no FROM checked_pages)
GROUP BY pull_id, last_no
