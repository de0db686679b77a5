"""Data sources and sinks: databases, the landing area and the warehouse."""
