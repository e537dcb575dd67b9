"""Models over the quality indices: nearest neighbours, clustering, and imputation of missing survey values."""
