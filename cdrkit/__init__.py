"""cdrkit: call-record and legacy-feed analytics on Spark DataFrames.

Subpackages:

* ``functions``  -- Column -> Column expressions (carrier codes, parsing, keys, ids).
* ``sources``    -- readers that turn files, tables and feeds into DataFrames.
* ``sinks``      -- writers (delimited text, JDBC, bounded files, partitioned Parquet).
* ``operators``  -- DataFrame -> DataFrame building blocks (wide-column cells, sampling,
                    graph components, top-k, sketches).
* ``plans``      -- end-to-end jobs over the call, tower, cell and feed tables.
* ``streaming``  -- Structured Streaming versions of the ingest and conversion jobs.
"""

__version__ = "0.1.0"
