"""Structured Streaming jobs. Each processes the available data, stops, and returns its result.

Given an ``interval`` such as "30 seconds", a job keeps processing new data until its query is
stopped. Called again with the same ``output``, it resumes from its checkpoint. No job sets a
watermark: edits arrive days late, and dropping one would permanently corrupt the map.
"""
