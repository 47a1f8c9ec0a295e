"""tessera: booking, workforce, film-catalogue, word-count, keyed-cell and
record-stream jobs as functions over Spark DataFrames.

Subpackages: ``functions`` (column expressions), ``operators`` (analyses
over DataFrames), ``sources`` (text files and catalog tables), ``streaming``
(record streams) and ``plans`` (whole jobs over a folder of tables);
``session`` holds the session settings and work-folder helpers.
"""
