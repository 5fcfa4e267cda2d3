"""Shortest paths and centrality metrics for a follower graph and a transport network."""
