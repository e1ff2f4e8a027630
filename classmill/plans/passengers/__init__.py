"""Passenger survival prediction from tabular records using a linear SVM."""
