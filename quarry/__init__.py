"""quarry: Spark-native data-engineering operators and jobs.

Plain functions over DataFrames, grouped by concern:

* ``sources``    - reading tables, landed message topics, files and databases
* ``functions``  - column-level helpers (parsing, recoding, masking, name cleaning)
* ``operators``  - DataFrame -> DataFrame building blocks (joins, windows, reshaping,
                   cleaning, dimensions, sampling, versioned tables)
* ``streaming``  - Structured Streaming jobs and sinks
* ``plans``      - ready-made jobs over the trading, host-login and staff tables
"""

__version__ = "0.1.0"
