"""Structured Streaming versions of the incremental jobs.

Every job reads a table as a file stream (files added later arrive as new
micro-batches), keeps its progress in a checkpoint folder, and writes its
result table through ``foreachBatch``:

* Aggregations keep their running state in the streaming state store.
  Small key spaces (years, days x classes, institutions) are written in
  complete mode, each batch appending a snapshot of the whole result; the
  token counts are written in update mode as versioned rows, so a batch only
  writes the keys it changed.  Output tables are only ever appended to.
* Per-row jobs (prepared tokens, classifications) append only rows whose key
  is not yet in the output table, so a batch replayed after a failure adds
  nothing twice.
* Sentences are never tagged before they are complete.  Where the rows mark a
  sentence's end, its steps wait in the state store and its path is appended
  once; where they don't, steps are kept as a table and decoded at the end.

A restart with the same checkpoint and output folders resumes where the last
run stopped.  ``run_*`` functions take streaming DataFrames and folders; the
``(spark, data_dir)`` queries stream the tables of a data folder into a fresh
run folder and return the final result.
"""

from __future__ import annotations

from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from textloom.operators import cleaning
from textloom.operators import text as tx
from textloom.operators.hmm import HiddenMarkovModel
from textloom.operators.joins import broadcast_if_small
from textloom.operators.naive_bayes import NaiveBayesModel
from textloom.plans import oracle_statement
from textloom.plans.corpus import TOP_INSTITUTIONS
from textloom.plans.tagging import model_from_folder
from textloom.session import join_path, run_dir
from textloom.sources.tables import load_table, path_exists, stream_table


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _start(stream_writer, checkpoint: str) -> StreamingQuery:
    return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_snapshot(path: str):
    """Append the batch's complete result, tagged with its batch id.

    Nothing already stored is rewritten or removed; readers take the newest
    snapshot (``latest_snapshot``).  A batch replayed after a failure writes
    the same snapshot again under the same id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest snapshot in a table written by ``_append_snapshot``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    rows = snapshots.join(F.broadcast(newest), "batch_id").drop("batch_id")
    return rows.distinct()


def _append_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key in a table of versioned rows."""
    newest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, [*keys, "batch_id"]).dropDuplicates(keys).drop("batch_id")


def _append_new(path: str, key: str, transform):
    """Append ``transform(batch)`` for batch rows whose ``key`` is not yet stored.

    The stored keys are first narrowed to those of the batch (a semi join
    against the batch's keys, broadcast when within bound), so the anti join
    that drops already-stored rows only meets the batch's own keys.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates([key]).persist()
        try:
            if path_exists(spark, path):
                keys = broadcast_if_small(fresh.select(key))
                seen = spark.read.parquet(path).select(key).join(keys, key, "left_semi")
                fresh_rows = fresh.join(seen, key, "left_anti")
            else:
                fresh_rows = fresh
            transform(fresh_rows).write.mode("append").parquet(path)
        finally:
            fresh.unpersist()

    return write


# -- papers per year -------------------------------------------------------------

YEAR_COUNTS_SCHEMA = "year int, num_papers bigint"


def run_papers_per_year(papers: DataFrame, out_path: str, checkpoint: str) -> None:
    counts = (
        cleaning.drop_missing_text(papers)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("num_papers"))
    )
    _run(_start(counts.writeStream.outputMode("complete").foreachBatch(_append_snapshot(out_path)), checkpoint))


def papers_per_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "papers_per_year_stream")
    out = join_path(run, "papers_per_year")
    run_papers_per_year(stream_table(spark, data_dir, "papers"), out, join_path(run, "checkpoint"))
    return latest_snapshot(spark, out, YEAR_COUNTS_SCHEMA)


# -- institutions ------------------------------------------------------------------

INSTITUTION_COUNTS_SCHEMA = "institution string, num_papers bigint"


def run_institution_counts(authors: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep the authorship-row count of every institution (not only the top)."""
    counts = cleaning.clean_authors(authors).groupBy("institution").agg(F.count(F.lit(1)).alias("num_papers"))
    _run(_start(counts.writeStream.outputMode("complete").foreachBatch(_append_snapshot(out_path)), checkpoint))


def top_institutions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "top_institutions_stream")
    out = join_path(run, "institution_counts")
    run_institution_counts(stream_table(spark, data_dir, "authors"), out, join_path(run, "checkpoint"))
    counts = latest_snapshot(spark, out, INSTITUTION_COUNTS_SCHEMA)
    top = counts.orderBy(F.col("num_papers").desc(), F.col("institution").asc()).limit(TOP_INSTITUTIONS)
    return top.select("institution", "num_papers")


# -- Naive Bayes counts -------------------------------------------------------------

NB_COUNTS_SCHEMA = "label int, token string, n bigint, batch_id bigint"


def run_nb_counts(labelled: DataFrame, out_path: str, checkpoint: str) -> None:
    """Running ``(label, token, n)`` counts; each batch writes the keys it changed."""
    counts = (
        labelled.where(F.col("label").isNotNull())
        .select("label", F.explode(F.filter(F.coalesce("tokens", F.array().cast("array<string>")), lambda t: t.isNotNull())).alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    _run(_start(counts.writeStream.outputMode("update").foreachBatch(_append_versions(out_path)), checkpoint))


def nb_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_versions(read_or_empty(spark, out_path, NB_COUNTS_SCHEMA), ["label", "token"])


def nb_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "nb_counts_stream")
    out = join_path(run, "class_word_counts")
    run_nb_counts(stream_table(spark, data_dir, "labelled_reviews"), out, join_path(run, "checkpoint"))
    return nb_counts(spark, out).select("label", "token", "n")


# -- prepared tokens ------------------------------------------------------------------

PREPARED_SCHEMA = "source_id bigint, tokens array<string>"


def run_prepare_text(papers: DataFrame, lemmas: DataFrame, stop_words: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append prepared tokens of arriving papers; papers already prepared are skipped."""
    lemmas, stop_words = lemmas.cache(), stop_words.cache()

    def prepare(batch: DataFrame) -> DataFrame:
        return tx.prepared(batch, lemmas, stop_words)

    docs = papers.where(F.col("full_text").isNotNull()).select("source_id", "full_text")
    _run(_start(docs.writeStream.foreachBatch(_append_new(out_path, "source_id", prepare)), checkpoint))


def prepare_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "prepare_text_stream")
    out = join_path(run, "prepared_tokens")
    run_prepare_text(
        stream_table(spark, data_dir, "papers"),
        load_table(spark, data_dir, "lemmas"),
        load_table(spark, data_dir, "stop_words"),
        out,
        join_path(run, "checkpoint"),
    )
    return read_or_empty(spark, out, PREPARED_SCHEMA)


# -- review classification --------------------------------------------------------------

PREDICTIONS_SCHEMA = "doc_id bigint, received_at timestamp_ntz, predicted int"
DAY_COUNTS_SCHEMA = "day date, predicted int, n_reviews bigint"


def run_review_classification(new_reviews: DataFrame, model: NaiveBayesModel, out_path: str, checkpoint: str) -> None:
    """Append one prediction per review id; re-sent reviews already classified are dropped."""

    def classify(batch: DataFrame) -> DataFrame:
        predicted = model.predict(batch)
        return batch.select("doc_id", "received_at").join(predicted, "doc_id")

    stream = new_reviews.select("doc_id", "tokens", "received_at")
    _run(_start(stream.writeStream.foreachBatch(_append_new(out_path, "doc_id", classify)), checkpoint))


def run_day_counts(predictions: DataFrame, out_path: str, checkpoint: str) -> None:
    """Reviews per arrival day and predicted class over the stream of predictions.

    Late reviews count in the day of their own ``received_at``; there is no
    watermark, and the state is one row per (day, class).
    """
    counts = (
        predictions.groupBy(F.to_date("received_at").alias("day"), "predicted")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    _run(_start(counts.writeStream.outputMode("complete").foreachBatch(_append_snapshot(out_path)), checkpoint))


def _classify_folder(spark: SparkSession, data_dir: str, run: str) -> str:
    model = NaiveBayesModel.fit(load_table(spark, data_dir, "labelled_reviews")).save(join_path(run, "model"))
    out = join_path(run, "predictions")
    run_review_classification(stream_table(spark, data_dir, "new_reviews"), model, out, join_path(run, "checkpoint"))
    return out


def review_classification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _classify_folder(spark, data_dir, run_dir(spark, "review_classification_stream"))
    return read_or_empty(spark, out, PREDICTIONS_SCHEMA)


def predicted_class_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "predicted_class_per_day")
    predictions = _classify_folder(spark, data_dir, run)
    out = join_path(run, "day_counts")
    stream = spark.readStream.schema(PREDICTIONS_SCHEMA).parquet(predictions)
    run_day_counts(stream, out, join_path(run, "day_checkpoint"))
    return latest_snapshot(spark, out, DAY_COUNTS_SCHEMA)


# -- sentence decoding -------------------------------------------------------------------

STEPS_SCHEMA = "seq_id bigint, position int, symbol int"


def run_keep_steps(observations: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep arriving sentence steps as a table, each row exactly once across restarts."""
    steps = observations.select("seq_id", "position", "symbol")
    _run(_start(steps.writeStream.format("parquet").option("path", out_path), checkpoint))


def decode_kept_steps(spark: SparkSession, model: HiddenMarkovModel, path: str) -> DataFrame:
    """Decode every sentence of a table written by ``run_keep_steps``."""
    return model.decode(spark.read.schema(STEPS_SCHEMA).parquet(path))


def tag_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences whose end is not marked: decoded once, after all rows are read."""
    run = run_dir(spark, "tag_decode_stream")
    steps = join_path(run, "steps")
    run_keep_steps(stream_table(spark, data_dir, "observations"), steps, join_path(run, "checkpoint"))
    return decode_kept_steps(spark, model_from_folder(spark, data_dir), steps)


# -- tagging a token feed ------------------------------------------------------------------

TAGGED_SCHEMA = "seq_id bigint, completed_at timestamp_ntz, states array<int>, log_prob double"
_WAITING = "positions array<int>, symbols array<int>, arrived array<bigint>, end int, published boolean"
_COMPLETE = "seq_id bigint, completed bigint, symbols array<int>"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _complete_sentences(key, frames, state):
    """Hold a sentence's tokens until none is missing up to its end, then return it once."""
    positions, symbols, arrived, end, published = state.get if state.exists else ([], [], [], -1, False)
    steps = dict(zip(positions, zip(symbols, arrived)))
    for frame in frames:
        if published:
            continue
        for position, symbol, at, is_last in frame[["position", "symbol", "at", "is_last"]].itertuples(index=False):
            steps[int(position)] = (None if pd.isna(symbol) else int(symbol), int(at))
            if is_last and position >= 0 and (end < 0 or position < end):
                end = int(position)
    if published:
        return
    if 0 <= end < len(steps) and all(position in steps for position in range(end + 1)):
        symbols, arrived = zip(*(steps[position] for position in range(end + 1)))
        state.update(([], [], [], end, True))
        yield pd.DataFrame({"seq_id": [key[0]], "completed": [max(arrived)], "symbols": [list(symbols)]})
    else:
        symbols, arrived = zip(*steps.values())
        state.update((list(steps), list(symbols), list(arrived), end, False))


def run_feed_tagging(feed: DataFrame, model: HiddenMarkovModel, out_path: str, checkpoint: str) -> None:
    """Append the best path of every sentence of ``feed`` once it is complete.

    A sentence ends at its lowest position marked ``is_last`` and is complete
    when every position from 0 to there has arrived, however late.  Only
    positions, symbols and arrival times of unfinished sentences wait in the
    state store; of a published one a mark stays, so re-sent tokens add nothing.
    """
    tokens = feed.select(
        "seq_id", "position", "symbol", "is_last", F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, arrived_at)").alias("at")
    )
    complete = tokens.groupBy("seq_id").applyInPandasWithState(
        _complete_sentences, _COMPLETE, _WAITING, "append", GroupStateTimeout.NoTimeout
    )
    append = _append_versions(out_path)

    def tag(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            paths = model.decode(batch.select("seq_id", F.posexplode("symbols").alias("position", "symbol")))
            ordered = F.array_sort(F.collect_list(F.struct("position", "state")))["state"]
            tagged = paths.groupBy("seq_id").agg(ordered.alias("states"), F.first("log_prob").alias("log_prob"))
            completed = F.expr(f"timestampadd(MICROSECOND, completed, {_EPOCH})").alias("completed_at")
            states = F.when(F.col("log_prob").isNotNull(), F.col("states")).alias("states")
            append(batch.join(tagged, "seq_id").select("seq_id", completed, states, "log_prob"), batch_id)
        finally:
            batch.unpersist()

    _run(_start(complete.writeStream.outputMode("append").foreachBatch(tag), checkpoint))


def tagged_sentences(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per published sentence; a batch repeated after a failure counts once."""
    return latest_versions(read_or_empty(spark, out_path, TAGGED_SCHEMA + ", batch_id bigint"), ["seq_id"])


def token_feed_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the sentences of ``token_feed`` as they become complete."""
    run = run_dir(spark, "token_feed_tagging")
    out = join_path(run, "tagged")
    feed = stream_table(spark, data_dir, "token_feed")
    run_feed_tagging(feed, model_from_folder(spark, data_dir), out, join_path(run, "checkpoint"))
    return tagged_sentences(spark, out).select("seq_id", "completed_at", "states", "log_prob")


def oracle_sql() -> dict[str, str]:
    """DuckDB statements of the final results: streams end where their batch queries do."""
    same = {
        "papers_per_year_stream": "papers_per_year",
        "top_institutions_stream": "top_institutions",
        "prepare_text_stream": "prepare_text",
        "nb_counts_stream": "nb_class_word_counts",
        "tag_decode_stream": "tag_decode_job",
    }
    statements = {stream: oracle_statement(batch) for stream, batch in same.items()}
    folder = resources.files(__package__).joinpath("sql")
    for name in ("review_classification_stream", "predicted_class_per_day"):
        statements[name] = folder.joinpath(f"{name}.sql").read_text()
    return statements
