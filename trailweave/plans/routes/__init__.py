"""Jobs for the route layer."""
