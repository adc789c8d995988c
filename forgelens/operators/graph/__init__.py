"""Graph algorithms implemented with joins and aggregations.

A graph is given either as *memberships* (``member``, ``group``), where members of the same group
are implicit neighbours, or as *edges* (``a``, ``b``), with one row per pair. Iterative algorithms
checkpoint every step to scratch storage, so losing an executor recomputes at most one step.
"""
