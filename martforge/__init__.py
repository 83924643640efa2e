"""martforge: retail star-schema analytics on Apache Spark.

The package builds and checks a star schema of order lines, computes business
KPIs over it, runs trend, ranking and segmentation analyses, scores
co-purchase recommendations and publishes data marts.  Every operator is a
lazy function from DataFrames to DataFrames, so Catalyst plans the whole job.

Layout:

* ``sources``   - reading and writing the star, the marts and JDBC tables
* ``functions`` - column helpers shared by the operators (versions, dates,
  money rounding, distributed row numbers)
* ``operators`` - the business computations
* ``plans``     - multi-step batch jobs (warehouse build, mart publishing,
  incremental refresh, upserts) and the named reports
* ``streaming`` - Structured Streaming versions of the feed jobs
"""

from martforge.schema import Star

__all__ = ["Star"]
