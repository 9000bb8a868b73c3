"""Jobs: each reads the flow tables from a folder and returns a result DataFrame."""
