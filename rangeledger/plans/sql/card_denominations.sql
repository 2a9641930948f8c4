SELECT serial, coalesce(denomination, -1) AS denomination, coalesce(source, 'none') AS source
FROM (SELECT DISTINCT serial FROM returned_serials) LEFT JOIN serial_worths USING (serial)
