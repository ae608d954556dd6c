"""brewline: a PySpark library that turns raw sales extracts into a checked star schema.

Bronze keeps every landed row as delivered with lineage; silver types,
cleans and settles versions; gold builds the daily sales fact and its outlet,
product, distributor and date dimensions, with profiling and reconciliation
at each layer.
"""

__version__ = "0.1.0"
