"""textloom: text and sequence analytics as Spark DataFrame jobs.

The package loads and cleans research-paper corpora, prepares text (tokens,
lemmas, stop words), builds TF-IDF features, fits LDA topic models, trains and
applies multinomial and binary Naive Bayes classifiers, and decodes tables of
sentences with hidden Markov models.  Every operator is a DataFrame
transformation, so Catalyst plans it and Spark runs it at cluster scale.

Layout:

* ``functions``  - Column helpers (missing markers, tokenizer, normalizer).
* ``sources``    - Table loading, CSV ingest and CSV exports.
* ``operators``  - DataFrame -> DataFrame operators and the model classes.
* ``plans``      - Named end-to-end queries over a folder of tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
