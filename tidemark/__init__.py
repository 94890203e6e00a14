"""tidemark: user-behaviour data jobs on Spark.

Events and user profiles are enriched, loaded into warehouse tables, kept
current in a ring of versioned snapshots by incremental upserts, copied between
document, keyed, JDBC and warehouse stores, laid out and compacted, and
summarised with sliding and top-k statistics.  Everything is expressed with the
DataFrame, Spark SQL and Structured Streaming APIs so that Catalyst plans the
work and it scales out with the cluster.

Sub-packages:

* ``sources``   readers and writers for document, file, JDBC and warehouse stores
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame-to-DataFrame transforms (projections, joins, ranking, audits)
* ``plans``     end-to-end jobs built from the operators (sync ring, loads, layout)
* ``streaming`` Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
