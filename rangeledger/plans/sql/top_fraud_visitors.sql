WITH suspects AS (
    SELECT visitor_id, count(DISTINCT serial) AS fraud_serials, count(DISTINCT return_id) AS suspect_returns
    FROM proper_return_ranges JOIN serial_frauds ON serial BETWEEN range_min AND range_max
    GROUP BY visitor_id
)
SELECT (row_number() OVER (ORDER BY fraud_serials DESC, visitor_id))::INT AS place, visitor_id,
       nullif(surname, '') AS surname, nullif(passport, '') AS passport, fraud_serials, suspect_returns, all_returns
FROM suspects
JOIN (SELECT visitor_id, count(*) AS all_returns FROM card_returns GROUP BY visitor_id) USING (visitor_id)
LEFT JOIN visitors USING (visitor_id)
QUALIFY place <= 100
