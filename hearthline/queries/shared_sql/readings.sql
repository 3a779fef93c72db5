-- The column "cell" read as each type; null where it is unreadable as that type.
CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS as_number,
CASE WHEN regexp_full_match(trim(cell, ' '), '[0-9]+') THEN try_cast(cell AS BIGINT) END AS as_key,
CASE WHEN regexp_matches(trim(cell, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
        THEN try_cast(trim(cell, ' ')[:10] AS DATE)
    WHEN regexp_full_match(trim(cell, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(trim(cell, ' '), '%m/%d/%Y')::DATE END AS as_date,
CASE lower(trim(cell, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean
