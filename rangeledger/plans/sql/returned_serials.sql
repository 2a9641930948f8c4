-- Every serial of every proper range.
SELECT *, unnest(generate_series(range_min, range_max)) AS serial FROM proper_return_ranges
