"""Road-accident and street-condition analytics on Spark.

The package loads raw accident and street deliveries, profiles them, matches
every accident to the street segment with the nearest endpoint, ranks
contributing factors, clusters accidents with distributed k-prototypes and
mines frequent itemsets and association rules inside each cluster.

Layout:

- ``functions``: column expressions (date and time buckets, strict number
  parsing, haversine distance).
- ``sources``: readers for the stored tables, the raw delimited deliveries and
  the per-cluster basket files.
- ``operators``: DataFrame-to-DataFrame building blocks (spatial grid join,
  profiles, top-k, k-prototypes, itemset and rule mining, sinks).
- ``plans``: named end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the collision feed.
"""

__version__ = "0.1.0"
