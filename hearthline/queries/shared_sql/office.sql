-- The normalized name of a row's listing office.
nullif(
    translate(trim(listofficename, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
) AS office
