"""Basketball results, team form and point-spread models on Spark.

``functions`` contains column expressions, ``operators`` domain-agnostic DataFrame operations,
``plans`` domain transformations, ``models`` model training, ``sources`` readers and writers,
``jobs`` and ``streaming`` the batch and streaming jobs that update stored tables, and ``queries``
predefined queries over a folder of tables.
"""

__version__ = "0.1.0"
