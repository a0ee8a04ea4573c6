"""loomkg: knowledge-graph analytics as Spark DataFrame plans.

Operators take and return DataFrames; jobs in :mod:`loomkg.jobs` read the
input tables from a folder and compose operators into finished queries.
"""

__version__ = "0.1.0"
