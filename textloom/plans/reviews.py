"""Review classification with Naive Bayes.

Labelled reviews train the model (every row with a label counts, copies
included); new reviews are scored once per distinct ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import distinct_tokens, tokenize
from textloom.operators.dedupe import without_copies
from textloom.operators.naive_bayes import NaiveBayesModel
from textloom.operators.suspects import suspect_labels
from textloom.session import join_path, run_dir
from textloom.sources.sinks import write_table
from textloom.sources.tables import load_table

TOP_TOKENS = 20
HOLDOUT_MODULUS = 5


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_reviews")


def _new(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "new_reviews")


def _model(spark: SparkSession, data_dir: str, binary: bool = False) -> NaiveBayesModel:
    return NaiveBayesModel.fit(_labelled(spark, data_dir), binary=binary)


def nb_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).classes.select("label", "n_docs", "log_prior")


def nb_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).vocabulary()


def nb_class_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).counts.select("label", "token", "n")


def nb_class_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).classes.select("label", "n_tokens", "denominator")


def nb_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).log_likelihoods()


def nb_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).scores(_new(spark, data_dir))


def top_tokens_per_class(loglik: DataFrame, k: int) -> DataFrame:
    """The ``k`` tokens of largest log-likelihood per label, ties by token.

    ``row_number() <= k`` over a label window is planned with a per-partition
    group limit before the shuffle, so each task sends at most ``k`` rows per
    label instead of the whole vocabulary.
    """
    w = Window.partitionBy("label").orderBy(F.col("loglik").desc(), F.col("token").asc())
    return (
        loglik.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int").alias("rank"), "token", "loglik")
    )


def nb_top_tokens_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tokens_per_class(_model(spark, data_dir).log_likelihoods(), TOP_TOKENS)


def dedupe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled review's tokens with repeats removed, first occurrences kept."""
    reviews = without_copies(_labelled(spark, data_dir).select("doc_id", "tokens"), "doc_id")
    return reviews.select("doc_id", distinct_tokens("tokens").alias("tokens"))


def binary_nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _model(spark, data_dir, binary=True)
    return model.log_likelihoods().join(F.broadcast(model.classes.select("label", "log_prior")), "label").select(
        "token", "label", "loglik", "log_prior"
    )


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial prediction of every distinct new review, without storing tables."""
    return _model(spark, data_dir).predict(_new(spark, data_dir))


def binary_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary model; a new review's repeated tokens each count."""
    return _model(spark, data_dir, binary=True).predict(_new(spark, data_dir))


def binary_nb_predict_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary model; each token of a new review also counts once."""
    return _model(spark, data_dir, binary=True).predict(_new(spark, data_dir), dedupe=True)


def train_predict(labelled: DataFrame, new: DataFrame, out_dir: str, binary: bool = False) -> DataFrame:
    """Train, store the model tables and write the predictions table under ``out_dir``."""
    model = NaiveBayesModel.fit(labelled, binary=binary).save(join_path(out_dir, "model"))
    return write_table(model.predict(new), out_dir, "predictions")


def nb_train_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_predict(_labelled(spark, data_dir), _new(spark, data_dir), run_dir(spark, "nb_train_predict"))


def binary_nb_train_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary training (tokens once per review); scoring counts every occurrence."""
    return train_predict(
        _labelled(spark, data_dir), _new(spark, data_dir), run_dir(spark, "binary_nb_train_predict"), binary=True
    )


def holdout_predictions(labelled: DataFrame, modulus: int = HOLDOUT_MODULUS, binary: bool = False) -> DataFrame:
    """``(doc_id, label, predicted)`` for reviews with ``doc_id % modulus = 0``.

    Rows with a NULL label are ignored; the other reviews (every row, copies
    included) train the model; each held-out review id is scored once.
    """
    rows = labelled.where(F.col("label").isNotNull())
    held = (F.col("doc_id") % modulus) == 0
    model = NaiveBayesModel.fit(rows.where(~held), binary=binary)
    test = without_copies(rows.where(held), "doc_id")
    return model.predict(test).join(test.select("doc_id", "label"), "doc_id")


def accuracy(judged: DataFrame) -> DataFrame:
    return judged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
    ).select(
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )


def holdout_accuracy(labelled: DataFrame, modulus: int = HOLDOUT_MODULUS, binary: bool = False) -> DataFrame:
    """Accuracy on the reviews with ``doc_id % modulus = 0``, trained on the rest."""
    return accuracy(holdout_predictions(labelled, modulus, binary))


def nb_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_accuracy(_labelled(spark, data_dir))


def binary_nb_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the binary model on the same fifth of the reviews."""
    return holdout_accuracy(_labelled(spark, data_dir), binary=True)


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews per (true label, predicted label) for the multinomial model."""
    judged = holdout_predictions(_labelled(spark, data_dir))
    return judged.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n_reviews"))


def suspect_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews that a model trained on all other reviews puts in another class."""
    return suspect_labels(_labelled(spark, data_dir), run_dir(spark, "suspect_labels"))


def language_holdout(documents: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Predict the language of documents with ``doc_id % modulus = 0``.

    Tokens come from the text tokenizer (length at least 2, case kept); the
    other documents with a language train a multinomial model.
    """
    docs = documents.select("doc_id", "lang", tokenize("text").alias("tokens"))
    held = (F.col("doc_id") % modulus) == 0
    model = NaiveBayesModel.fit(docs.where(~held), label_col="lang")
    return model.predict(docs.where(held))


def language_holdout_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_holdout(load_table(spark, data_dir, "documents"))


def language_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the language classifier on its held-out documents with a known language."""
    documents = load_table(spark, data_dir, "documents")
    truth = documents.where(F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    return accuracy(language_holdout(documents).join(truth, "doc_id"))
