SELECT call_id, range_min, range_max, fraud_count > 0 AS suspect FROM range_profiles
