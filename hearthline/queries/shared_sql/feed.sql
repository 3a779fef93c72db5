-- The feed pages, the objects in the readable ones, their cells, and the typed records.
checked_pages AS (
    SELECT *,
        CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
            AS readable,
        CASE WHEN readable THEN body END AS document
    FROM feed_pages
),
objects AS (
    SELECT page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, json_extract(document, '$.value[*]') AS items FROM checked_pages)
),
feed_cells AS (
    SELECT page_id, fetched_at, record_no, lower(unnest(json_keys(item))) AS field,
        unnest(list_transform(json_extract_string(item, '$.*'), lambda x: nullif(x, ''))) AS cell
    FROM objects
),
feed AS (
    SELECT page_id, fetched_at, {{record_fields}}
    FROM (SELECT *, {{readings}} FROM feed_cells) GROUP BY page_id, fetched_at, record_no
)
