SELECT tag.key AS tag_key, tag.value AS tag_value, count(*) AS way_estimate
FROM (SELECT unnest(map_entries(tags)) AS tag FROM osm_ways)
WHERE tag.value IS NOT NULL
GROUP BY ALL HAVING 500 * count(*) >= (SELECT count(*) FROM osm_ways)
