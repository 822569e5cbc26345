"""Demand and occupancy models. Each is trained on aggregates, so fitting scans the trips only once."""
