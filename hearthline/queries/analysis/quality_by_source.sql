WITH {{flagged}}
SELECT originatingsystemname, extract_month, count(*) AS row_count,
    count(*) FILTER (invalid_numeric_flag) AS bad_numbers,
    count(*) FILTER (listing_after_close_flag OR purchase_after_close_flag OR negative_timeline_flag)
        AS bad_dates,
    count(*) FILTER (missing_coord_flag OR out_of_state_flag) AS bad_coordinates,
    count(*) FILTER (({{is_valid}}) IS NOT TRUE) AS removed_count,
    removed_count / row_count AS removed_share
FROM flagged WHERE originatingsystemname IS NOT NULL GROUP BY originatingsystemname, extract_month
