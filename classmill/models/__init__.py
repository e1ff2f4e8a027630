"""Classifiers: a linear SVM, a decision tree and a dense network, each trained on Spark."""
