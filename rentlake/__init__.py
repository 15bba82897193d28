"""rentlake: rental-listing analytics on Spark.

Saved search-result pages become listing cards (bronze), typed and
deduplicated listings (silver), geocoded and outlier-free listings (gold),
a schema-checked serving table, and reports on each neighborhood.

Every stage is a ``DataFrame -> DataFrame`` operator or a small job built
from them; storage paths, thresholds and the run date are arguments.
"""

__version__ = "0.1.0"
