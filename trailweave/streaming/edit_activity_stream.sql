WITH events AS (
    SELECT 'member' AS feed, seq, changed_at, received_at, op,
        IF(member_type = 1, osm_id, NULL) AS way
    FROM member_changes
    UNION
    SELECT 'highway', seq, changed_at, received_at, op, osm_id FROM highway_changes
)
SELECT feed, date_trunc('hour', changed_at) AS hour_start,
    count(*) FILTER (op = 'INSERT') AS inserts, count(*) FILTER (op = 'UPDATE') AS updates,
    count(*) FILTER (op = 'DELETE') AS deletes, count(DISTINCT way) AS way_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_events
FROM events GROUP BY ALL
