-- Each call once, with its session trimmed and its bounds as numbers.
SELECT * REPLACE (nullif(trim(session_id, ' '), '') AS session_id, nullif(login, '') AS login,
                  nullif(result_code, '') AS result_code, nullif(result_message, '') AS result_message),
       CASE WHEN regexp_full_match(trim(icc_min, ' '), '[0-9]{1,10}') THEN trim(icc_min, ' ')::BIGINT END AS low,
       CASE WHEN regexp_full_match(trim(icc_max, ' '), '[0-9]{1,10}') THEN trim(icc_max, ' ')::BIGINT END AS high,
       (call_ts AT TIME ZONE 'UTC')::DATE AS call_day,
       row_number() OVER (ORDER BY call_ts, call_id) AS turn
FROM (SELECT DISTINCT ON (call_id) * FROM desk_calls)
