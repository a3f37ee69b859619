"""Jobs that validate the source tables and write or maintain derived tables."""
