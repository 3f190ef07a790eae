"""Feature encoding and k-means clustering of invoice lines."""
