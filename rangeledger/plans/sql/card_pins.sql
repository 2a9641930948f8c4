SELECT serial,
       CASE WHEN count(card_id) = 1 THEN min(pin) ELSE '0' END AS pin,
       CASE WHEN count(*) FILTER (status = 5) = 1 THEN min(pin) FILTER (status = 5) ELSE '0' END AS sold_pin
FROM (SELECT DISTINCT serial FROM activation_cards) LEFT JOIN serial_cards USING (serial)
GROUP BY serial
