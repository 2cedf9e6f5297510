"""Reusable DataFrame operators: numbering, ordering, merging, grids and splits."""
