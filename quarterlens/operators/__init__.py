"""DataFrame -> DataFrame operators: decoding, pivoting, keys, features, models, scores."""
