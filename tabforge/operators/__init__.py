"""DataFrame operators: dataset shaping, profiling, cleaning, encoding, modeling, metrics and sketches."""
