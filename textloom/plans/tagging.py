"""Sentence tagging with a hidden Markov model.

Queries decode every observed sentence under the model in ``tag_start``,
``tag_transition`` and ``tag_emission``, and profile the model and the
sentences before decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.hmm import HiddenMarkovModel
from textloom.operators.joins import broadcast_if_small
from textloom.operators.posteriors import ObservedSentences, refit, state_confidence
from textloom.session import run_dir
from textloom.sources.sinks import write_table
from textloom.sources.tables import load_table

REFIT_ROUNDS = 10

# A state whose totals exceed 1 by more than this is flagged.
TOTAL_SLACK = 1e-9


def model_from_folder(spark: SparkSession, data_dir: str) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        load_table(spark, data_dir, "tag_start"),
        load_table(spark, data_dir, "tag_transition"),
        load_table(spark, data_dir, "tag_emission"),
    )


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "observations")


def viterbi_trellis(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = model_from_folder(spark, data_dir).trellis(_observations(spark, data_dir))
    return cells.select("seq_id", "position", "state", "log_score")


def viterbi_backpointers(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = model_from_folder(spark, data_dir).trellis(_observations(spark, data_dir))
    return cells.select("seq_id", "position", "state", "prev_state")


def viterbi_best_score(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = model_from_folder(spark, data_dir).summary(_observations(spark, data_dir))
    return summary.select("seq_id", "n_steps", "final_state", "log_prob")


def viterbi_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_from_folder(spark, data_dir).decode(_observations(spark, data_dir)).select("seq_id", "position", "state")


def decode_sentences(model: HiddenMarkovModel, observations: DataFrame, out_dir: str) -> DataFrame:
    """Decode every sentence and write the table ``decoded_states``."""
    return write_table(model.decode(observations), out_dir, "decoded_states")


def tag_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_sentences(model_from_folder(spark, data_dir), _observations(spark, data_dir), run_dir(spark, "tag_decode"))


def state_counts(decoded: DataFrame) -> DataFrame:
    """Steps and sentences per decoded state; impossible sentences add nothing."""
    return (
        decoded.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_steps"), F.count_distinct("seq_id").alias("n_sentences"))
    )


def decoded_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_counts(model_from_folder(spark, data_dir).decode(_observations(spark, data_dir)))


def quarantine(summary: DataFrame) -> DataFrame:
    """Sentences no path can produce, with the step where every path dies."""
    return summary.where(F.col("log_prob").isNull()).select("seq_id", "dead_position", "dead_symbol", "reason")


def impossible_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined sentence ids so decoding reports can name them."""
    summary = model_from_folder(spark, data_dir).summary(_observations(spark, data_dir))
    return write_table(quarantine(summary), run_dir(spark, "impossible_sentences"), "quarantined_sentences")


def profile_sentences(observations: DataFrame, emission: DataFrame) -> DataFrame:
    """Per sentence: rows, steps, position range, gaps, repeats, unusable symbols.

    Two aggregations, each combined on every partition before its shuffle:
    first per ``(seq_id, position)`` step, then per sentence, so one very
    long sentence is spread over many tasks.
    """
    known = broadcast_if_small(emission.select("symbol").distinct().withColumn("known", F.lit(True)))
    steps = (
        observations.select("seq_id", "position", "symbol")
        .groupBy("seq_id", "position")
        .agg(F.count(F.lit(1)).alias("n"), F.first("symbol", ignorenulls=False).alias("symbol"))
        .join(known, "symbol", "left")
    )
    return steps.groupBy("seq_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_steps"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        (F.max("position").cast("bigint") - F.min("position") + 1 - F.count(F.lit(1))).alias("n_gaps"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.count_if(F.col("symbol").isNull()).alias("n_null_symbols"),
        F.count_if(F.col("symbol").isNotNull() & F.col("known").isNull()).alias("n_unknown_symbols"),
    )


def sentence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_sentences(_observations(spark, data_dir), load_table(spark, data_dir, "tag_emission"))


def profile_model(start: DataFrame, transition: DataFrame, emission: DataFrame) -> DataFrame:
    """Per state: start probability and the totals of its transition and emission rows."""
    states = (
        start.select("state")
        .unionByName(transition.select(F.col("from_state").alias("state")))
        .unionByName(transition.select(F.col("to_state").alias("state")))
        .unionByName(emission.select("state"))
        .distinct()
    )
    trans = transition.groupBy(F.col("from_state").alias("state")).agg(
        F.sum("prob").alias("transition_total"), F.count_if(F.col("prob") > 0).alias("n_successors")
    )
    emit = emission.groupBy("state").agg(
        F.sum("prob").alias("emission_total"), F.count_if(F.col("prob") > 0).alias("n_symbols")
    )
    return (
        states.join(start.select("state", F.col("prob").alias("start_prob")), "state", "left")
        .join(trans, "state", "left")
        .join(emit, "state", "left")
        .select(
            "state",
            F.coalesce("start_prob", F.lit(0.0)).alias("start_prob"),
            F.coalesce("transition_total", F.lit(0.0)).alias("transition_total"),
            F.coalesce("n_successors", F.lit(0)).cast("bigint").alias("n_successors"),
            F.coalesce("emission_total", F.lit(0.0)).alias("emission_total"),
            F.coalesce("n_symbols", F.lit(0)).cast("bigint").alias("n_symbols"),
        )
    )


def flag_model_states(profile: DataFrame, slack: float = TOTAL_SLACK) -> DataFrame:
    """States whose start, transition or emission totals exceed 1 by more than ``slack``."""
    limit = 1 + slack
    return profile.where(
        (F.col("start_prob") > limit) | (F.col("transition_total") > limit) | (F.col("emission_total") > limit)
    ).withColumn(
        "problem",
        F.concat_ws(
            ",",
            F.when(F.col("start_prob") > limit, F.lit("start")),
            F.when(F.col("transition_total") > limit, F.lit("transition")),
            F.when(F.col("emission_total") > limit, F.lit("emission")),
        ),
    )


def tag_model_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tagging model; states over the limit are written to ``flagged_states``."""
    profile = profile_model(
        load_table(spark, data_dir, "tag_start"),
        load_table(spark, data_dir, "tag_transition"),
        load_table(spark, data_dir, "tag_emission"),
    )
    out = run_dir(spark, "tag_model_profile")
    stored = write_table(profile, out, "state_profile")
    write_table(flag_model_states(stored), out, "flagged_states")
    return stored


def tag_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's most probable state over all paths of its sentence, to find tags worth checking."""
    sentences = ObservedSentences(_observations(spark, data_dir), run_dir(spark, "tag_confidence"))
    return state_confidence(model_from_folder(spark, data_dir), sentences)


def model_rows(model: HiddenMarkovModel) -> DataFrame:
    """``(part, state, target, prob)``: the three tables of a model as one."""
    none = F.lit(None).cast("int")
    return (
        model.start.select(F.lit("start").alias("part"), "state", none.alias("target"), "prob")
        .union(model.transition.select(F.lit("transition"), "from_state", "to_state", "prob"))
        .union(model.emission.select(F.lit("emission"), "state", "symbol", "prob"))
    )


def tag_model_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tagging model to the observed sentences and write its three tables.

    They are in the folder of the last round, in the form of the given ones.
    """
    out = run_dir(spark, "tag_model_refit")
    return model_rows(refit(model_from_folder(spark, data_dir), ObservedSentences(_observations(spark, data_dir), out), REFIT_ROUNDS, out))
