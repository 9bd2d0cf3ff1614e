"""Purchase-intent analytics on Spark.

From a log of shopper actions and tables of shoppers, products and review
snapshots, the package builds features as of a cutoff date, labels them with
later purchases, trains boosted-tree models, picks the likeliest buyers and
products, and evaluates the picks. Every step is a DataFrame job: the work is
declared with the DataFrame API and runs partitioned on the cluster.

Subpackages:

* ``sources``   readers and writers for the input tables, CSV exports and stores
* ``functions`` column expressions (age codes, tenure buckets, decay, ratios, hashes)
* ``operators`` keyed aggregates, ranks, labels, profiles, selection and evaluation
* ``plans``     feature datasets, models and the runnable jobs
* ``streaming`` Structured Streaming versions of the running counts
"""

__version__ = "0.1.0"
