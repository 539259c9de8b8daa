"""newsflow: classify news articles into sections, in batch and on streams, with Spark.

The package turns landed search-API pages and topic records into an article corpus,
profiles that corpus, builds hashed TF-IDF features, trains logistic regression and
naive Bayes section classifiers, and scores a topic stream with the saved models.

Layout:

* ``sources``   - readers and writers: feed pages, topic folders or Kafka, CSV corpora.
* ``functions`` - column expressions: tokens, stop words, message codecs, headings.
* ``operators`` - DataFrame -> DataFrame operators: codes, profiles, metrics, similarity.
* ``plans``     - fitted units: the feature bundle, the classifiers, the training job.
* ``streaming`` - Structured Streaming jobs: archive, featurize, score, metrics, dedup.
* ``jobs``      - one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
