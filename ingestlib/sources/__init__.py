"""Data sources: the landing zone, plug-in connectors and paginated HTTP APIs."""
