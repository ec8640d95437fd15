"""Farmer group reports: membership, leadership and networks."""
