"""lexidrift: sentiment analytics over short social posts on Apache Spark.

The library cleans and tokenises posts, scores them against a sentiment
lexicon, collects the words that the lexicon does not know, learns new
lexicon entries for them month by month and re-scores posts with the base
and learned entries blended.  Every operator takes and returns Spark
DataFrames and is built from Spark's own expressions, joins, windows and
aggregates, so the same code runs on a laptop and on a large cluster.

Packages:

* ``functions`` - column expressions (text rules, date parsing, tags, ranking)
* ``sources``   - readers and writers for posts, the feed and language resources
* ``operators`` - table-in, table-out steps of the analysis
* ``plans``     - the wired pipeline and one job per report
* ``streaming`` - Structured Streaming versions of the ingest and counts
"""

from lexidrift.config import Thresholds

__all__ = ["Thresholds"]
