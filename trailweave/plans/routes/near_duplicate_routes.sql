WITH ways AS (
    SELECT *, count(*) OVER (PARTITION BY route, relation_id) AS size
    FROM (SELECT DISTINCT route, relation_id, osm_id FROM $main_members)
)
SELECT route, a.relation_id AS relation_a, b.relation_id AS relation_b, count(*) AS shared_ways,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM ways AS a JOIN ways AS b USING (route, osm_id)
WHERE a.relation_id < b.relation_id
GROUP BY route, relation_a, relation_b, a.size, b.size HAVING similarity >= 0.8
