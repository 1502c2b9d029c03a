"""Jobs that start from a raw extract: nodes, ways and relations."""
