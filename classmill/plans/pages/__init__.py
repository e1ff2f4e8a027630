"""Evergreen web page classification using crawl features and a dense neural network."""
