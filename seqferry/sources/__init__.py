"""Readers: source listings, manifests and the archive catalog as DataFrames."""
