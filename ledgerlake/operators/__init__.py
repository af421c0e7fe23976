"""DataFrame operators: cleaning, keys, modelling, constraints, selections, sketches, categories."""
