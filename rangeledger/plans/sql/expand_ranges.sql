SELECT return_id, position, serial, printf('%010d', serial) AS icc, denomination FROM returned_serials
