WITH booked AS (
    SELECT amount, status, lag(status) OVER so_far AS earlier,
           date_trunc('month', max(history_date) OVER so_far AT TIME ZONE 'UTC')::DATE AS month
    FROM return_history JOIN return_totals USING (return_id)
    WINDOW so_far AS (PARTITION BY return_id ORDER BY history_id)
), months AS (
    SELECT month, sum(if(earlier IS NULL, amount, 0))::BIGINT AS accepted,
           sum(if(NOT was_open AND status NOT IN (300, 400, 600), amount, 0))::BIGINT AS reopened,
           sum(if(was_open AND status = 300, amount, 0))::BIGINT AS committed,
           sum(if(was_open AND status = 400, amount, 0))::BIGINT AS cancelled,
           sum(if(was_open AND status = 600, amount, 0))::BIGINT AS activated
    FROM (SELECT *, coalesce(earlier NOT IN (300, 400, 600), true) AS was_open FROM booked)
    GROUP BY month
), rolled AS (
    SELECT *, (sum(accepted + reopened - committed - cancelled - activated) OVER (ORDER BY month))::BIGINT AS closing
    FROM months
)
SELECT month, lag(closing, 1, 0) OVER (ORDER BY month) AS opening, * EXCLUDE (month) FROM rolled
