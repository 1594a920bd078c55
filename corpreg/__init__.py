"""corpreg: company-registry ingest, checks, documents and search on Apache Spark.

Modules:

- ``specs``: the registry's table specs, CSV dialect and constants.
- ``sources``: shard archives (discover, route, parse), delimited text, Parquet, JSON Lines.
- ``functions``: column expressions (ids, flags, codes, decimals, trigrams, folding).
- ``operators``: DataFrame operators (validation, serving, joins, documents, search,
  profiling, listings).
- ``sinks``: Parquet, CSV, JSON Lines, clustered layouts, collection and relational loads.
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: incremental ingest of archives as they arrive.
"""

__version__ = "0.1.0"
