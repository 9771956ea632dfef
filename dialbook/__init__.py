"""dialbook: telephone billing and churn analytics on Spark.

The package turns raw call, voicemail and support records plus customer
contracts into a priced call fact table and an enriched customer dimension,
reports on revenue, usage and cancellations, builds monthly churn cases and
trains MLlib classifiers that estimate which customers leave.

Layout:

* ``sources``   -- declared schemas, typed loaders and table writers
* ``functions`` -- column expressions (calendar, money, hashing, key text)
* ``operators`` -- reusable DataFrame operators (integrity checks, skew-safe
  joins, distributed ranking, longest-prefix lookup)
* ``plans``     -- the warehouse build, reports, churn features and models
* ``streaming`` -- incremental fact table, running bills and contract upserts
* ``jobs``      -- one function per named job taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
