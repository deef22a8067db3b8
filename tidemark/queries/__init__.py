"""Built-in queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A query that runs a job does so on a new lake in the shared checkpoint folder and returns what the job wrote. To run
jobs on a persistent lake, use ``tidemark.plans`` or the command line.
"""
