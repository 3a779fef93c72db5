WITH RECURSIVE {{homes}}, {{lives}},
closed AS (
    SELECT listingkey FROM listing_history WHERE mlsstatus = 'Closed'
    UNION SELECT listingkey FROM sold_history WHERE mlsstatus = 'Closed'
),
stays AS (
    SELECT home_id, listingkey, started, coalesce(contracted, deactivated, last_seen) AS ended,
        least(ended, horizon) AS counted_until,
        range(started - DATE '1970-01-01', counted_until - DATE '1970-01-01') AS days,
        (listingkey IN (FROM closed)) IS TRUE AS is_sold
    FROM lives JOIN homes USING (listingkey),
        (SELECT max(extracted_at)::DATE AS horizon FROM listing_history)
    WHERE ended >= started
),
spells AS (
    SELECT *, row_number() OVER in_order AS place,
        1 + count(*) FILTER (is_sold) OVER in_order - is_sold::INT AS spell_no
    FROM stays WINDOW in_order AS (PARTITION BY home_id ORDER BY started, listingkey)
)
SELECT home_id, spell_no::INT AS spell_no, count(*) AS listing_count, min(started) AS first_listed,
    list_unique(flatten(list(days)))::INT AS cumulative_days,
    arg_max(listingkey, place) AS last_listingkey, arg_max(len(days), place)::INT AS last_listing_days,
    arg_max(is_sold, place) AS is_sold
FROM spells GROUP BY home_id, spell_no
