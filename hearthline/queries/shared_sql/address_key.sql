-- The normalized address and postal code of a row, and whether together they identify a home.
translate(
    regexp_replace(trim(unparsedaddress, ' '), ' +', ' ', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
) AS address,
postalcode[:5] AS postal_code,
address NOT IN ('', '0 undisclosed') AND postal_code != '' AS has_address
