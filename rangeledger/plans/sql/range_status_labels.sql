SELECT call_id, sold_count, fraud_count, returnable_count AS defective_count,
       CASE WHEN sold_count + fraud_count + returnable_count = range_max - range_min + 1 THEN
           concat_ws('+', CASE WHEN sold_count > 0 THEN 'sold' END, CASE WHEN fraud_count > 0 THEN 'fraud' END,
                          CASE WHEN returnable_count > 0 THEN 'defective' END) END AS label
FROM range_profiles JOIN legal_defective_ranges USING (call_id)
