"""cabflow: Spark jobs for loading, cleaning and reporting on taxi trip records.

The package is a set of DataFrame-to-DataFrame functions (``operators``, ``functions``),
readers (``sources``), whole jobs over a folder of tables (``plans``) and Structured
Streaming jobs (``streaming``).  Everything runs as Spark SQL / DataFrame plans so that
Catalyst can prune, push down and pick join strategies.
"""

__version__ = "0.1.0"
