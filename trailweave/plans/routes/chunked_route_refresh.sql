WITH edited AS $member_table_upsert
FROM (WITH route_members AS (FROM edited) FROM $chunked_route_pyramid)
