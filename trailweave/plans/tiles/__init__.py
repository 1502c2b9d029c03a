"""Jobs for serving the layers: viewport queries, request logs and tilesets."""
