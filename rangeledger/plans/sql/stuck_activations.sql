WITH tallies AS (
    SELECT return_id, card_count, count(*) FILTER (result_code = '0') AS activated,
           count(msisdn) FILTER (result_code IS NULL AND result_message IS NULL) AS pending,
           count(card_id) FILTER (result_code IS NULL AND result_message IS NULL) - pending AS unreachable,
           count(coalesce(result_code, result_message)) - activated AS failed
    FROM card_returns JOIN return_totals USING (return_id) LEFT JOIN queue_rows USING (return_id)
    WHERE status = 500
    GROUP BY return_id, card_count
)
SELECT return_id,
       CASE WHEN activated + pending + unreachable + failed = 0 THEN 'not_queued'
            WHEN activated > card_count THEN 'too_many_successes'
            WHEN unreachable > 0 THEN 'no_phone'
            WHEN failed > 0 THEN 'cards_failed' ELSE 'cards_missing' END AS reason,
       * EXCLUDE (return_id)
FROM tallies
WHERE activated > card_count OR activated + pending < greatest(card_count, 1)
