"""Graph algorithms as joins and aggregations. Vertices have an ``id``; edges run from ``src`` to ``dst``."""
