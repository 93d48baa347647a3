"""Scores of institutions in the network of shared papers.

A reader who moves from institution to institution follows a shared paper with
probability ``FOLLOWED`` and starts anew anywhere otherwise; an institution's
score is the share of time spent there.  A partner therefore counts more the
better connected it is itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.joins import broadcast_if_small
from textloom.operators.reports import institution_collaborations, paper_institutions
from textloom.sources.sinks import write_table

FOLLOWED = 0.85
# The scores are final when no score changes by more than this share of itself.
SETTLED = 1e-9


def institution_scores(clean_authors: DataFrame, out_dir: str) -> DataFrame:
    """``(institution, score)`` for every institution; the scores sum to 1.

    Names are compared in lower case and without spaces at their ends.  An
    institution without partners passes its visits on to all institutions
    alike.  Such institutions all have the same score, which follows from their
    number, so each step only joins scores with the shared papers.  Steps are
    lengthened by Chebyshev's factors, which takes a quarter as many of them.
    The scores of every step are a table under ``out_dir``.
    """
    pairs = write_table(institution_collaborations(clean_authors, out_dir), out_dir, "collaborations")
    links = pairs.select(F.col("institution_a").alias("institution"), F.col("institution_b").alias("partner"), "n_papers")
    links = links.unionByName(
        pairs.select(F.col("institution_b").alias("institution"), F.col("institution_a").alias("partner"), "n_papers")
    )
    links = write_table(links, out_dir, "links")
    totals = write_table(links.groupBy("institution").agg(F.sum("n_papers").alias("total")), out_dir, "totals")
    names = paper_institutions(clean_authors).select("institution").distinct()
    names = write_table(names.join(totals, "institution", "left"), out_dir, "institutions")

    n, linked, papers = names.agg(F.count("*"), F.count("total"), F.sum("total")).first()
    if not n:
        return names.select("institution", F.lit(None).cast("double").alias("score"))
    least = (1 - FOLLOWED) / (n - FOLLOWED * (n - linked))
    alone = names.where("total is null").select("institution", F.lit(least).alias("score"))
    if not linked:
        return alone

    # Without new starts, visits would be in proportion to the shared papers: a close first guess.
    visits = 1 - (n - linked) * least
    scores = totals.select("institution", "total", (F.col("total") * (visits / papers)).alias("score"))
    scores = scores.withColumn("before", F.col("score"))
    step, change, factor = 0, 1.0, 1.0
    while change > SETTLED:
        sent = broadcast_if_small(scores.select(F.col("institution").alias("partner"), (F.col("score") / F.col("total")).alias("sent")))
        received = links.join(sent, "partner").groupBy("institution").agg(F.sum(F.col("sent") * F.col("n_papers")).alias("received"))
        plain = F.lit(least) + FOLLOWED * F.col("received")
        new = received.join(scores, "institution").select(
            "institution",
            "total",
            (F.col("before") + factor * (plain - F.col("before"))).alias("score"),
            F.col("score").alias("before"),
        )
        step += 1
        factor = 1 / (1 - FOLLOWED**2 * factor / (2 if step == 1 else 4))
        scores = write_table(new, out_dir, f"scores_{step}")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
    return scores.select("institution", "score").unionByName(alone)
