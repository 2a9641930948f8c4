-- The proper ranges of the returns that are not cancelled.
SELECT * FROM proper_return_ranges WHERE status <> 400
