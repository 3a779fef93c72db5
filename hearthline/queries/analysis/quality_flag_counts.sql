WITH {{flagged}}
UNPIVOT (SELECT count(nullif(COLUMNS('.*_flag$'), false)) AS "\0" FROM flagged)
ON COLUMNS(*) INTO NAME flag_name VALUE flagged_count
