"""tagwise: Spark-native analytics for tagged, scored question archives.

The library turns raw HTML questions and their tag assignments into a clean,
tagged text corpus, summarises it (scores, tags, length, time, closure), draws
reproducible samples, builds text features, trains and evaluates models for
tag classification, score regression and topic discovery, reshapes results
for charts, and reconciles the assets of a written report.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark SQL expressions and ``pyspark.ml`` stages, so the
work is planned by Catalyst and runs distributed; only model-sized values
(labels, vocabularies, metrics) ever reach the driver.
"""

__version__ = "0.1.0"
