SELECT c.card_id, c.version, c.status, count(h.version) AS versions,
       max(h.status) FILTER (WHERE h.version = c.version) AS recorded_status,
       max(h.status) FILTER (WHERE h.version::BIGINT + 1 = c.version) AS previous_status,
       max(h.version) AS top_version, arg_max_null(h.status, h.version) AS top_status
FROM cards c LEFT JOIN card_history h USING (card_id)
GROUP BY c.card_id, c.version, c.status
