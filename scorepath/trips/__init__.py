"""Build, filter, analyze and export a station graph from bike trips."""
