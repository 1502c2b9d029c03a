"""Jobs for the facility layer."""
