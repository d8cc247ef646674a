"""quarry: batch data jobs on Spark DataFrames.

Taxi-trip marts and a partitioned trip warehouse, music-store sales analysis,
feed ingestion (CSV lines, XML rates, paged JSON), table profiling and
cleaning, a naive Bayes spam filter, regression studies and tree-model
tuning, all expressed as DataFrame plans that Catalyst can optimize.

Layout:
    functions/  column expressions (exact rounding, tokens, calendar columns)
    sources/    readers and writers (feed payload parsers, CSV reports, JDBC, warehouse)
    operators/  DataFrame -> DataFrame transformations, one module per domain
    plans/      whole jobs: read tables from a data folder, run operators, write results
    streaming/  Structured Streaming versions of the marts and loaders
"""

__version__ = "0.1.0"
