"""DataFrame transformations, parameterised by key, time and metric columns."""
