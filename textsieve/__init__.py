"""textsieve: mail archives to a labelled corpus, text normalisation and a
Naive Bayes spam classifier, written as Spark jobs.

Subpackages:

* ``sources``   -- mbox archive scan, labelled CSV corpus reader and writer.
* ``functions`` -- ``Column -> Column`` text functions: normalisers, HTML to
  text, white-space flattening, tokenising and feature hashing.
* ``operators`` -- ``DataFrame -> DataFrame`` jobs: MIME extraction, corpus
  building, split, features, models, evaluation, verdict merging.
* ``streaming`` -- Structured Streaming jobs that score and count arriving mail.
* ``plans``     -- end-to-end jobs over a folder of named Parquet tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
