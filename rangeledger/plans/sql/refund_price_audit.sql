SELECT return_id, position, coalesce(sum(r.denomination), 0)::BIGINT AS paid,
       coalesce(sum(d.denomination) FILTER (d.denomination >= 1), 0)::BIGINT AS worth, paid - worth AS overpaid,
       count(*) FILTER (d.denomination >= 1 AND d.denomination IS DISTINCT FROM r.denomination) AS mispriced,
       count(*) FILTER (d.denomination < 1) AS unpriced
FROM returned_serials r JOIN card_denominations d USING (serial)
WHERE status <> 400
GROUP BY return_id, position
