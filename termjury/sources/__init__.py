"""Reading input tables and the results store."""
