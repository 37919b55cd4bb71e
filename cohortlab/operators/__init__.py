"""General DataFrame operators over subject / visit / event data."""
