WITH entries AS (
    SELECT * FROM return_history
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY return_id ORDER BY history_id)
), stays AS (
    SELECT status, date_trunc('month', history_date AT TIME ZONE 'UTC')::DATE AS month,
           epoch_us(lead(history_date) OVER (PARTITION BY return_id ORDER BY history_id)) - epoch_us(history_date) AS micros,
           if(micros < 0, 0, micros // 1000000) AS seconds
    FROM entries
)
SELECT status, month, count(seconds) AS closed_stays, count(*) - count(seconds) AS open_stays,
       sum(seconds)::DOUBLE / count(seconds) AS mean_seconds,
       quantile_disc(seconds, 0.5) AS median_seconds, max(seconds) AS max_seconds
FROM stays
GROUP BY ALL
