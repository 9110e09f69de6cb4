"""loadgate: contract-driven validation and loading of tabular exports on Spark.

A source export and its target table's contract go in; accepted rows, rejected
rows tagged with the first rule they break, and audit counts that add up come
out. See README.md for the modules and how to run the jobs.
"""

__version__ = "0.1.0"
