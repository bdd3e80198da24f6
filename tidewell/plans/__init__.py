"""Ready-made jobs over named tables in a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame``.  Jobs that write side outputs
(text files, streaming tables) put them in a fresh folder under the session's shared
checkpoint folder and return the result as a DataFrame.
"""
