"""Entity history and user behaviour modelling on Apache Spark.

The package is layered, and each layer imports only from the ones before it:

``functions``   column expressions
``operators``   table-agnostic ``DataFrame -> DataFrame`` transformations
``sources``     raw inputs and warehouse tables
``plans``       batch jobs over players, films, games and web traffic
``streaming``   jobs that incrementally update tables from a stream
``llm``         optional: operators and jobs that prepare a text corpus for training

Top-level modules provide shared utilities: settings, scratch storage and the CLI.
"""

__version__ = "0.1.0"
