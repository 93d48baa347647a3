"""Labels that a Naive Bayes model trained on all other documents contradicts.

Leaving a document out changes the model only by the document's own counts, so
one set of counts serves all documents: each score is put together from the
counts of all rows less those of the document itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import non_null_tokens
from textloom.operators.naive_bayes import SCORE_SUM, TIE_TOLERANCE
from textloom.sources.sinks import write_table


def suspect_labels(labelled: DataFrame, out_dir: str) -> DataFrame:
    """``(doc_id, label, predicted, margin)`` of documents whose label the others' model contradicts.

    Works on ``labelled(doc_id, label, tokens)``.  Rows that share a
    ``doc_id`` are copies of one document: each counts in training, and all are
    left out when their document is judged.  Rows without a label are ignored.
    With ``n`` the occurrences of a word in a class's other rows, ``m`` the
    document's words that other rows have, and ``d`` the class's words plus the
    vocabulary, both without the document, a class scores
    ``log prior + sum of ln(n + 1) - m * ln(d)``.  ``margin`` is how far the
    predicted class is ahead, NULL if no other document has the label.
    """
    rows = labelled.where("label is not null").select("doc_id", "label", non_null_tokens("tokens").alias("tokens"))
    docs = rows.groupBy("doc_id").agg(
        F.first("label").alias("label"), F.first("tokens").alias("tokens"), F.count("*").alias("copies")
    )
    docs = write_table(docs, out_dir, "documents")
    words = docs.select("doc_id", "label", "copies", F.explode("tokens").alias("token"))
    words = words.groupBy("doc_id", "label", "copies", "token").agg(F.count("*").alias("k"))
    words = write_table(words, out_dir, "words")

    # One row per token with its count in each class that has it.
    counts = words.groupBy("token", "label").agg(F.sum(F.col("k") * F.col("copies")).alias("n"))
    by_token = counts.groupBy("token").agg(
        F.sum("n").alias("everywhere"), F.collect_list(F.struct("label", "n")).alias("by_class")
    )
    by_token = write_table(by_token, out_dir, "counts")
    classes = docs.groupBy("label").agg(
        F.sum("copies").alias("n_rows"), F.sum(F.col("copies") * F.size("tokens")).alias("n_tokens")
    )
    classes = write_table(classes, out_dir, "classes")
    n_rows, vocabulary = classes.agg(F.sum("n_rows")).first()[0], by_token.count()

    own = F.col("k") * F.col("copies")
    known = words.join(by_token, "token").withColumn("elsewhere", F.col("everywhere") > own)
    facts = write_table(
        known.groupBy("doc_id").agg(
            F.sum(F.when(F.col("elsewhere"), F.col("k")).otherwise(0)).alias("m"),
            F.count_if(~F.col("elsewhere")).alias("only_here"),
        ),
        out_dir,
        "known_words",
    )
    gains = (
        known.where("elsewhere")
        .select("doc_id", F.col("label").alias("own_label"), "k", own.alias("own"), F.inline("by_class"))
        .withColumn("others", F.col("n") - F.when(F.col("label") == F.col("own_label"), F.col("own")).otherwise(0))
        .groupBy("doc_id", "label")
        .agg(F.sum((F.col("k") * F.log(F.col("others") + 1)).cast(SCORE_SUM)).cast("double").alias("gain"))
    )

    judged = docs.select("doc_id", F.col("label").alias("own_label"), "copies", F.size("tokens").alias("size"))
    judged = judged.join(facts, "doc_id", "left").crossJoin(classes).join(gains, ["doc_id", "label"], "left")
    mine = F.when(F.col("label") == F.col("own_label"), F.col("copies")).otherwise(0)
    left_rows = F.col("n_rows") - mine
    words_left = F.col("n_tokens") - mine * F.col("size") + vocabulary - F.coalesce("only_here", F.lit(0))
    m = F.coalesce("m", F.lit(0))
    penalty = F.when(m > 0, m * F.log(words_left)).otherwise(0.0)
    prior = F.log(left_rows / (F.lit(n_rows) - F.col("copies")))
    scores = judged.where(left_rows > 0).select(
        "doc_id", "own_label", "label", (prior + F.coalesce("gain", F.lit(0.0)) - penalty).alias("score")
    )

    per_doc = scores.groupBy("doc_id", "own_label").agg(F.collect_list(F.struct("label", "score")).alias("scores"))
    per_doc = per_doc.withColumn("best", F.array_max(F.transform("scores", lambda s: s["score"])))
    tied = F.filter("scores", lambda s: s["score"] >= F.col("best") - TIE_TOLERANCE)
    per_doc = per_doc.withColumn("predicted", F.array_min(F.transform(tied, lambda s: s["label"])))
    score_of = lambda label: F.get(F.filter("scores", lambda s: s["label"] == label), F.lit(0))["score"]
    return per_doc.where("predicted <> own_label").select(
        "doc_id",
        F.col("own_label").alias("label"),
        "predicted",
        (score_of(F.col("predicted")) - score_of(F.col("own_label"))).alias("margin"),
    )
