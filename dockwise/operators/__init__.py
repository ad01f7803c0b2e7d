"""DataFrame-to-DataFrame operators: typing, movements, keys, sketches, graphs."""
