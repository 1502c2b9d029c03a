"""Graph analysis jobs for the cycling network."""
