"""tidewell: sensor streams, access-log counts, regression and next-word decoding on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``tidewell.operators``),
column-expression helpers (``tidewell.functions``), readers (``tidewell.sources``),
streaming sinks and runners (``tidewell.streaming``) and ready-made jobs over named
tables (``tidewell.plans``).  Every operator does its data work on Spark executors;
only fixed-size results (model coefficients, moments, histories) reach the driver.
"""

__version__ = "0.1.0"
