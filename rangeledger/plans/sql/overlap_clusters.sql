WITH RECURSIVE links AS (
    SELECT DISTINCT a.return_id, b.return_id AS other
    FROM claimed_return_ranges a
    JOIN claimed_return_ranges b ON a.range_min <= b.range_max AND b.range_min <= a.range_max
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.return_id, l.other FROM reachable r JOIN links l ON l.return_id = r.other
), members AS (
    SELECT return_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY return_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT serial) AS cluster_serials
    FROM members JOIN returned_serials USING (return_id) GROUP BY cluster_id
)
SELECT return_id, cluster_id, cluster_size, cluster_serials FROM members JOIN sizes USING (cluster_id)
