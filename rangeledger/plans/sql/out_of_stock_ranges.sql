WITH universe AS (
    SELECT min(serial) AS lowest, max(serial) AS highest FROM serial_cards
), starts AS (
    SELECT lowest AS gap_min FROM universe UNION SELECT range_max + 1 FROM stock_ranges
), found AS (
    SELECT gap_min, least(highest, (SELECT min(range_min) - 1 FROM stock_ranges WHERE range_min > gap_min)) AS gap_max
    FROM starts JOIN universe ON gap_min BETWEEN lowest AND highest
    WHERE NOT EXISTS (FROM stock_ranges WHERE gap_min BETWEEN range_min AND range_max)
)
SELECT *, gap_max - gap_min + 1 AS size FROM found
