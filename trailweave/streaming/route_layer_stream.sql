FROM $route_pyramid_refresh
