"""Job definitions. Each job takes a SparkSession and a data directory, wires sources to operators, and returns a DataFrame.

The data directory contains either the input tables or a warehouse populated by `publish_layers`. Given a warehouse,
jobs read the stored matches instead of recomputing them. Jobs that write output take a target `warehouse`, which
defaults to a new scratch directory.
"""
