SELECT card_id, serial, start_date AS defective_since
FROM sold_then_defective ANTI JOIN serial_frauds USING (serial)
WHERE serial IS NOT NULL AND start_date >= TIMESTAMPTZ '2023-03-01 00:00:00+00'
  AND user_id = (SELECT min(user_id) FROM staff WHERE upper(login) = 'SCRAP_DESK' HAVING count(*) = 1)
