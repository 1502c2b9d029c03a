"""Read input tables, store intermediate results and publish outputs."""
