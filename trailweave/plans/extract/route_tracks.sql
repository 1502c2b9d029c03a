WITH RECURSIVE entries AS (
    SELECT id AS relation_id, unnest(members) AS entry, generate_subscripts(members, 1) AS position,
        tags['route'] AS route, coalesce(tags['ref'], '') AS ref, tags['network'] AS network,
        coalesce(tags['name'], '') AS name
    FROM osm_relations
    WHERE tags['type'] = 'route' AND tags['route'] IN ('bicycle', 'hiking')
),
legs AS MATERIALIZED (
    SELECT *, row_number() OVER listed AS leg, geometry[1] AS head, geometry[-1] AS tail,
        coalesce(lead([geometry[1], geometry[-1]]) OVER listed, []) AS next_ends
    FROM entries JOIN $way_geometry ON osm_id = entry.ref
    WHERE entry.member_type = 1 AND $network_level IS NOT NULL AND $is_sound
        AND coalesce(entry.role, '') IN ('', 'forward', 'backward', 'reverse')
    WINDOW listed AS (PARTITION BY relation_id ORDER BY position)
),
walk AS (
    SELECT DISTINCT relation_id, 0::BIGINT AS leg, 0 AS track_no, false AS is_reversed,
        NULL::STRUCT(x DOUBLE, y DOUBLE) AS reached
    FROM legs
    UNION ALL
    SELECT legs.relation_id, legs.leg, track_no + if(reached = head OR reached = tail, 0, 1),
        CASE WHEN reached = head THEN false WHEN reached = tail THEN true
            ELSE list_contains(next_ends, head) AND NOT list_contains(next_ends, tail) END AS turned,
        if(turned, head, tail)
    FROM walk JOIN legs ON legs.relation_id = walk.relation_id AND legs.leg = walk.leg + 1
),
tracks AS (
    SELECT relation_id, track_no, list(osm_id ORDER BY leg) AS way_ids,
        flatten(list(if(is_reversed, list_reverse(geometry), geometry) ORDER BY leg)) AS geometry,
        route, ref, network, name
    FROM legs JOIN walk USING (relation_id, leg) GROUP BY ALL
)
SELECT * REPLACE ($without_repeats AS geometry) FROM tracks
