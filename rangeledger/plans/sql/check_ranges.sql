WITH lots AS (
    SELECT code AS lot, price FROM code_lists WHERE kind = 'LOT'
), judged AS (
    SELECT call_id, label, price, size,
           CASE WHEN NOT has_any_role THEN 10109
                WHEN unreadable THEN 10991
                WHEN size < 1 THEN 10002
                WHEN size > 10000 THEN 10003
                WHEN size IS NULL OR plain_count + fraud_count = 0 THEN 10001
                WHEN plain_count + fraud_count <> size THEN 10012
                WHEN label IS NULL AND (min_status = 5 AND max_status = 5) IS NOT TRUE THEN 10006
                WHEN plain_count > 0 AND (min_lot IS NULL OR min_lot NOT IN (SELECT lot FROM lots)
                                          OR max_lot NOT IN (SELECT lot FROM lots)) THEN 10007
                WHEN min_lot <> max_lot THEN 10081
                WHEN min_fraud_lot <> max_fraud_lot THEN 10082
                WHEN min_lot <> min_fraud_lot THEN 10083
                WHEN lot IS NULL THEN 10991
                WHEN price IS NULL OR price < 1 THEN 10091
                WHEN overlap_count > 0 THEN 10101
                ELSE 0 END AS verdict
    FROM asked_ranges
    JOIN role_flags USING (call_id)
    LEFT JOIN range_profiles USING (call_id)
    LEFT JOIN (SELECT call_id, label FROM range_status_labels) USING (call_id)
    LEFT JOIN range_conflicts USING (call_id)
    LEFT JOIN lots ON lot = coalesce(min_lot, min_fraud_lot)
)
SELECT call_id, verdict AS code, if(verdict = 0, label, NULL) AS label, if(verdict = 0, price, NULL) AS price,
       if(verdict = 0, size, NULL) AS card_count, if(verdict = 0, size * price, NULL) AS amount,
       call_id IN (SELECT call_id FROM warehouse_alerts) AS in_stock
FROM judged
