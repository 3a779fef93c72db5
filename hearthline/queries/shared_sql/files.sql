-- The CSV extracts, their lines, the cells bound to each header, and the typed records.
extracts AS (
    SELECT file_name, split_part(file_name, '_', 1) AS kind,
        regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM extract_files WHERE file_name GLOB 'sold_*.csv' OR file_name GLOB 'listing_*.csv'
),
lines AS (
    SELECT file_name, kind, line_no,
        list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
        ) AS cells
    FROM (
        SELECT file_name, kind, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM extracts
    )
),
header_fields AS (
    SELECT file_name, kind, lower(name) AS field, min(place) AS place
    FROM (
        SELECT file_name, kind, unnest(cells) AS name, generate_subscripts(cells, 1) AS place
        FROM lines WHERE line_no = 1
    )
    GROUP BY ALL
),
file_cells AS (
    SELECT *, {{readings}}
    FROM (
        SELECT file_name, kind, line_no, field,
            CASE WHEN cells[place] NOT IN {{missing_tokens}} THEN cells[place] END AS cell
        FROM lines JOIN header_fields USING (file_name, kind) WHERE line_no > 1
    )
),
file_records AS (
    SELECT file_name, kind, {{record_fields}} FROM file_cells GROUP BY file_name, kind, line_no
)
