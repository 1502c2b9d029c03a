WITH route_members AS $route_member_import
FROM $route_pyramid_build
