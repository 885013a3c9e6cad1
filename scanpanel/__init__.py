"""Market analytics for retail scanner panels on Apache Spark.

The package turns raw store x month x product scan deliveries into a clean
panel and runs the market studies built on it: shares and trends, logit
demand with cost instruments, price co-movement networks, lasso selection of
sales drivers and outlier screening of price series.  Every step that grows
with the data is a Spark DataFrame plan; NumPy only ever sees small
per-group summaries (a p x p moment matrix, one short price series).

Layout:
    sources/    declared schemas, table readers, CSV import and export
    functions/  null-safe column expressions
    operators/  general table operators and the statistical kernels
    plans/      the analyses, DataFrame in and DataFrame out
    streaming/  incremental maintenance of the panel from a stream
    jobs        one function per named job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
