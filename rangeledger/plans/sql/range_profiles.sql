WITH plain AS (
    SELECT call_id, range_min, range_max, count(serial) AS plain_count, min(p.status) AS min_status,
           max(p.status) AS max_status, min(lot) AS min_lot, max(lot) AS max_lot
    FROM checkable_ranges LEFT JOIN plain_cards p ON serial BETWEEN range_min AND range_max
    GROUP BY ALL
), reported AS (
    SELECT call_id, count(serial) AS fraud_count, min(lot) AS min_fraud_lot, max(lot) AS max_fraud_lot
    FROM checkable_ranges LEFT JOIN serial_frauds ON serial BETWEEN range_min AND range_max
    GROUP BY ALL
)
SELECT * FROM plain JOIN reported USING (call_id)
