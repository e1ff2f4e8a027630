"""Batch jobs and reports for the passenger, digit image and web page datasets.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write also
take an ``output`` directory (see ``classmill.sources.store``), which defaults to a new directory
under the cluster's shared directory.
"""
