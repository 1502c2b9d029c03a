-- Merges the points joined by two-way edges, then takes the full closure of what is left.
WITH RECURSIVE
edges AS (SELECT [from_x, from_y] AS source, [to_x, to_y] AS target FROM $cycling_directed_edges),
undirected_links(node, neighbour) AS (
    (SELECT source, target FROM edges INTERSECT SELECT target, source FROM edges)
    UNION SELECT unnest([source, target]), unnest([source, target]) FROM edges
),
merged AS MATERIALIZED $least_connected_node,
steps AS (
    SELECT DISTINCT a.label AS source, b.label AS target
    FROM edges JOIN merged AS a ON a.node = edges.source JOIN merged AS b ON b.node = edges.target
),
reach(source, target) AS (
    SELECT label, label FROM merged
    UNION
    SELECT reach.source, steps.target FROM reach JOIN steps ON steps.source = reach.target
),
roots AS (
    SELECT source AS label, min(target) AS root
    FROM (FROM reach INTERSECT SELECT target, source FROM reach) GROUP BY ALL
),
borders AS (
    SELECT a.root AS left_area, b.root AS entered_area
    FROM steps JOIN roots AS a ON a.label = source JOIN roots AS b ON b.label = target
    WHERE a.root != b.root
)
SELECT root[1] AS root_x, root[2] AS root_y, count(*) AS point_count,
    root IN (SELECT entered_area FROM borders) AS can_enter,
    root IN (SELECT left_area FROM borders) AS can_leave
FROM merged JOIN roots USING (label) GROUP BY root
