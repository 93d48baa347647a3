"""Every named query of the library, by name.

Each entry is a function ``(spark, data_dir) -> DataFrame`` over a folder of
Parquet tables.  The command-line runner (``python -m textloom``) looks
queries up here.
"""

from __future__ import annotations

from textloom.plans import corpus, reviews, tagging, text, topics
from textloom.streaming import jobs as streams

BATCH = {
    "topic_model_job": topics.topic_model_job,
    "corpus_report_job": corpus.corpus_report_job,
    "nb_train_predict_job": reviews.nb_train_predict_job,
    "binary_nb_train_predict_job": reviews.binary_nb_train_predict_job,
    "tag_decode_job": tagging.tag_decode_job,
    "topic_assignments_export": topics.topic_assignments_export,
    "topic_terms_export": topics.topic_terms_export,
    "language_holdout_nb": reviews.language_holdout_nb,
    "language_holdout_accuracy": reviews.language_holdout_accuracy,
    "nb_class_priors": reviews.nb_class_priors,
    "nb_vocabulary": reviews.nb_vocabulary,
    "nb_class_word_counts": reviews.nb_class_word_counts,
    "nb_class_denominators": reviews.nb_class_denominators,
    "nb_log_likelihoods": reviews.nb_log_likelihoods,
    "nb_class_scores": reviews.nb_class_scores,
    "nb_predict": reviews.nb_predict,
    "binary_nb_train": reviews.binary_nb_train,
    "binary_nb_predict": reviews.binary_nb_predict,
    "binary_nb_predict_presence": reviews.binary_nb_predict_presence,
    "nb_top_tokens_per_class": reviews.nb_top_tokens_per_class,
    "nb_holdout_accuracy": reviews.nb_holdout_accuracy,
    "binary_nb_holdout_accuracy": reviews.binary_nb_holdout_accuracy,
    "nb_confusion_matrix": reviews.nb_confusion_matrix,
    "dedupe_tokens": reviews.dedupe_tokens,
    "null_profile": corpus.null_profile,
    "null_profile_after_cleaning": corpus.null_profile_after_cleaning,
    "fill_missing_authors": corpus.fill_missing_authors,
    "fill_missing_abstract": corpus.fill_missing_abstract,
    "drop_incomplete_authors": corpus.drop_incomplete_authors,
    "drop_missing_text": corpus.drop_missing_text,
    "author_full_name": corpus.author_full_name,
    "top_institutions": corpus.top_institutions,
    "top_authors": corpus.top_authors,
    "papers_per_year": corpus.papers_per_year,
    "corpus_sample": corpus.corpus_sample,
    "institution_papers_per_year": corpus.institution_papers_per_year,
    "viterbi_trellis": tagging.viterbi_trellis,
    "viterbi_backpointers": tagging.viterbi_backpointers,
    "viterbi_best_score": tagging.viterbi_best_score,
    "viterbi_decode": tagging.viterbi_decode,
    "decoded_state_counts": tagging.decoded_state_counts,
    "tag_model_profile": tagging.tag_model_profile,
    "sentence_profile": tagging.sentence_profile,
    "impossible_sentences": tagging.impossible_sentences,
    "tag_confidence": tagging.tag_confidence,
    "tag_model_refit_job": tagging.tag_model_refit_job,
    "tokenize": text.tokenize,
    "lemmatize": text.lemmatize,
    "normalize_tokens": text.normalize_tokens,
    "remove_stopwords": text.remove_stopwords,
    "prepare_text": text.prepare_text,
    "top_vocabulary": text.top_vocabulary,
    "term_frequencies": text.term_frequencies,
    "idf_weights": text.idf_weights,
    "tfidf": text.tfidf,
    "tfidf_top_terms_per_paper": text.tfidf_top_terms_per_paper,
    "top_terms_per_year": text.top_terms_per_year,
    "approx_vocabulary_size": text.approx_vocabulary_size,
    "describe_topics": topics.describe_topics,
    "doc_topic_distribution": topics.doc_topic_distribution,
    "dominant_topic": topics.dominant_topic,
    "topic_top_words": topics.topic_top_words,
    "documents_per_topic": topics.documents_per_topic,
    "topics_per_year": topics.topics_per_year,
    "approx_distinct_dominant_topics": topics.approx_distinct_dominant_topics,
    "topic_count_search": topics.topic_count_search,
    "topic_terms_tf_weighting": topics.topic_terms_tf_weighting,
    "stored_topic_model_job": topics.stored_topic_model_job,
    "topic_coherence": topics.topic_coherence,
    "nmf_topics_job": topics.nmf_topics_job,
    "bigram_scores": text.bigram_scores,
    "related_papers_job": text.related_papers_job,
    "institution_collaborations": corpus.institution_collaborations,
}

STREAMS = {
    "papers_per_year_stream": streams.papers_per_year_stream,
    "top_institutions_stream": streams.top_institutions_stream,
    "prepare_text_stream": streams.prepare_text_stream,
    "nb_counts_stream": streams.nb_counts_stream,
    "review_classification_stream": streams.review_classification_stream,
    "predicted_class_per_day": streams.predicted_class_per_day,
    "tag_decode_stream": streams.tag_decode_stream,
    "token_feed_tagging_job": streams.token_feed_tagging_job,
}

QUERIES = {**BATCH, **STREAMS}
