"""The entity graph, which models tables as labelled vertices and directed edges."""
