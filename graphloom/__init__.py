"""graphloom: turn nested bill records into a property graph with Spark DataFrames.

The package reads bill records (JSON or columnar), unnests their lists, builds a dense,
deterministic node dictionary, resolves typed edges, attaches bill properties and writes
vertex, edge and audit tables.  Every step is a DataFrame transformation planned by
Catalyst; nothing is gathered on the driver or in a single task.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
