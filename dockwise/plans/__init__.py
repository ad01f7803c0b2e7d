"""Jobs: each reads the raw tables of a folder and returns its result DataFrame."""
