"""Text statistics and knowledge-graph construction on Spark DataFrames.

Every operator is a function from DataFrames (or Columns) to DataFrames (or
Columns).  Jobs in :mod:`lexigraph.plans` read the input tables from a folder
and compose the operators into one lazy plan per result.
"""

__version__ = "0.1.0"
