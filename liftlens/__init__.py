"""liftlens: incrementality measurement for test/control ad experiments, as Spark DataFrame jobs.

Start with ``liftlens.plans.jobs`` for whole jobs over a folder of export tables, or with
``liftlens.plans.report.incrementality_report`` to run the report on DataFrames of your own.
"""

__version__ = "0.1.0"
