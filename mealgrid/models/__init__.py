"""Machine learning models. Each model takes DataFrames, trains on the cluster and returns its predictions."""
