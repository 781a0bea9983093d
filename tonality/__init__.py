"""Review sentiment analytics on Spark.

Composable DataFrame operators that clean review text, count words per
sentiment class, stem a corpus, split data reproducibly, build hashed TF-IDF
features, train and tune classifiers and compute evaluation tables (metrics,
ROC and precision-recall curves, confusion matrices) as distributed jobs.

Subpackages:

* ``functions``  -- column expressions (text cleaning, labels, stemming)
* ``sources``    -- readers and writers (CSV exports, tables, stored splits, reports)
* ``operators``  -- DataFrame-to-DataFrame building blocks
* ``plans``      -- end-to-end jobs over a folder of tables
* ``streaming``  -- Structured Streaming versions of the ingest, counting and scoring jobs
"""

__version__ = "0.1.0"
