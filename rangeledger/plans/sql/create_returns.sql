WITH items AS (
    SELECT i.*, coalesce(w.denomination, -1) AS worth,
           CASE WHEN code <> 0 THEN code
                WHEN EXISTS (FROM claimed_return_ranges a WHERE a.range_min <= i.range_max AND i.range_min <= a.range_max)
                THEN 20011 END AS fault
    FROM parse_range_lists i LEFT JOIN serial_worths w ON w.serial = i.range_min
), lists AS (
    SELECT call_id, first(fault ORDER BY position) FILTER (fault IS NOT NULL) AS fault, min(worth) AS least_worth,
           sum(range_max - range_min + 1)::BIGINT AS cards, sum((range_max - range_min + 1) * worth)::BIGINT AS money
    FROM items GROUP BY call_id
), judged AS (
    SELECT call_id, session_id, turn, cards, money,
           CASE WHEN NOT has_sales THEN 20014
                WHEN call_id IN (SELECT call_id FROM range_list_items WHERE length(item) > 30) THEN 20991
                WHEN fault IS NOT NULL THEN fault
                WHEN call_id IN (SELECT rival FROM rival_creations WHERE rival = rival_creations.call_id) THEN 20004
                WHEN payment_type = 1 AND coalesce(length(trim(bank_account, ' ')), 0) <> 23 THEN 20005
                WHEN payment_type = 1 AND bank = 0 THEN 20006
                WHEN least_worth < 1 THEN 20007
                WHEN r.code <> 0 THEN 20012
                ELSE 0 END AS code
    FROM distinct_calls JOIN lists USING (call_id) JOIN role_flags USING (call_id) JOIN reconcile_ranges r USING (call_id)
), beaten AS (
    SELECT j.call_id FROM judged j JOIN judged e ON e.session_id = j.session_id WHERE e.code = 0 AND e.turn < j.turn
    UNION
    SELECT j.call_id FROM judged j JOIN rival_creations USING (call_id) JOIN judged e ON e.call_id = rival
    WHERE e.code = 0 AND e.turn < j.turn
), recorded AS (
    SELECT call_id, row_number() OVER (ORDER BY turn) AS number FROM judged ANTI JOIN beaten USING (call_id) WHERE code = 0
), id_blocks AS (
    SELECT count(*) AS width, (SELECT greatest(max(return_id), 0) FROM card_returns)
               + width * unnest(generate_series((SELECT count(*) FROM return_history))) AS base
    FROM judged
), free_blocks AS (
    SELECT base FROM id_blocks ANTI JOIN return_history ON return_id BETWEEN base + 1 AND base + width
)
SELECT call_id, code, if(code = 0, cards, NULL) AS card_count, if(code = 0, money, NULL) AS amount,
       code = 0 AND number IS NULL AS deferred, (SELECT min(base) FROM free_blocks) + number AS return_id
FROM judged LEFT JOIN recorded USING (call_id)
