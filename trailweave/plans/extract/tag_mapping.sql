WITH tried AS (
    SELECT *, coalesce(tags[tag_key] IS NOT NULL AND tag_value IN (tags[tag_key], '__any__'), false)
        AS is_match
    FROM osm_ways, mapping_rules
)
SELECT target, id AS osm_id,
    coalesce(list(coalesce(tags[tag_key], '') ORDER BY rule_id) FILTER (kind = 'column'), [])
        AS tag_values
FROM tried
GROUP BY target, id
HAVING bool_or(kind = 'accept' AND is_match) AND NOT bool_or(kind = 'reject' AND is_match)
    AND count(DISTINCT tag_key) FILTER (kind = 'require')
        = count(DISTINCT tag_key) FILTER (kind = 'require' AND is_match)
