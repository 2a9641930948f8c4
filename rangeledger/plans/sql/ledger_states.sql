-- Who holds each card after each commit or cancellation of a return that has it.
WITH RECURSIVE events AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY history_id) AS place
    FROM (SELECT DISTINCT card_id, serial, return_id, history_id, h.status
          FROM return_history h JOIN proper_return_ranges USING (return_id)
          JOIN serial_cards ON serial BETWEEN range_min AND range_max
          WHERE h.status IN (300, 400))
), states AS (
    SELECT card_id, serial, 0::BIGINT AS place, NULL::BIGINT AS history_id,
           NULL::STRUCT(return_id BIGINT, inserted_by BIGINT, updated_by BIGINT) AS held
    FROM events WHERE place = 1
    UNION ALL
    SELECT e.card_id, e.serial, e.place, e.history_id,
           CASE WHEN held.return_id <> e.return_id THEN held
                WHEN status = 300 THEN {return_id: e.return_id, inserted_by: coalesce(held.inserted_by, e.history_id),
                                        updated_by: e.history_id} END
    FROM states s JOIN events e ON e.card_id = s.card_id AND e.place = s.place + 1
)
SELECT * FROM states
