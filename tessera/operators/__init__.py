"""Distributed operators: scaling, ordering, neighbour search, knee, DBSCAN, scoring."""
