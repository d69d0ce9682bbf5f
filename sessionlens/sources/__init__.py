"""Reading, registering, querying and writing the session tables."""
