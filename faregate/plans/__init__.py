"""Jobs that compose operators with storage: the warehouse refresh and query entry points."""
