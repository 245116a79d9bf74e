"""usagelens: usage statistics of a competitive game, computed with Spark.

Monthly snapshot files list the entities used on teams with weighted maps of
their facets (abilities, items, moves, teammates, natures and spreads). This
package loads those snapshots into a partitioned Parquet usage table, reports
the outcome of every file, and answers questions about what is used most, what
it is used with and how that changes over time.

Every query is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions; the jobs in :mod:`usagelens.plans` bind them to a
folder of Parquet tables.
"""

from usagelens.schema import FACETS, USAGE_COLUMNS, USAGE_SCHEMA

__all__ = ["FACETS", "USAGE_COLUMNS", "USAGE_SCHEMA"]
