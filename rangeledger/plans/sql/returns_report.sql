WITH base AS (
    SELECT *, first_date AT TIME ZONE 'UTC' AS created FROM report_cards WHERE year(created) = 2023
), lines AS (
    SELECT 1 AS level, NULL::BIGINT AS return_id, NULL::BIGINT AS denomination, NULL::BIGINT AS serial,
           'Total returns for 2023/01/01 - 2023/12/31' AS info, sum(1)::BIGINT AS quantity,
           sum(return_amount)::BIGINT AS amount
    FROM (SELECT DISTINCT return_id, return_amount FROM base)
    UNION
    SELECT 2, return_id, NULL, NULL,
           concat('No. ', return_id, ' ', first_status_name, ' ', strftime(created, '%Y/%m/%d'), ' ', creator,
                  ' (', last_status_name, ')'),
           return_card_count, return_amount
    FROM base
    UNION
    SELECT 3, return_id, denomination, range_min, printf('Range %010d - %010d', range_min, range_max),
           range_max - range_min + 1, (range_max - range_min + 1) * denomination
    FROM base
    UNION
    SELECT 4, return_id, denomination, serial, printf('ICC = %010d', serial), 1, denomination FROM base
)
SELECT row_number() OVER (ORDER BY return_id NULLS FIRST, denomination NULLS FIRST, serial NULLS FIRST,
                                   level, quantity) AS line,
       *
FROM lines
