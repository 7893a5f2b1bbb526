"""Graph algorithms over clients and transfers. Edges are rows with ``src`` and ``dst`` columns.

Iterative algorithms materialize their state after each iteration and run to convergence, regardless of path length.
"""
