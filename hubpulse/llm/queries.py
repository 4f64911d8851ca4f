"""Ready-made corpus jobs: each reads a folder of tables and returns one result.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hubpulse.llm import (
    conversation_trie, factorisation, hmm, host_reputation, line_windows, personal_data, pieces, pivots, projections,
    quality_rules, simhash, tag_paths, templates,
)
from hubpulse.llm.words import bind
from hubpulse.sources.tables import read_table

URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}
PIECES_FILE = "piece_bpe_32k.model"


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 per document id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def pieces_file(folder: str | None = None) -> str:
    """The tokenizer's vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = factorisation.train(docs, labels.where(_fold(labels["doc_id"], 3) != 1))
    return factorisation.score(docs, machine).select(
        "doc_id", (_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier passages of three lines."""
    return line_windows.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, and counts of the four strict kinds."""
    return personal_data.find(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url: listed rules first, else its host's record of readable pages."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    good = bind(quality_rules.measures(visible), lambda m: ~quality_rules.any_broken(quality_rules.RULES, m))
    return host_reputation.judge(read_table(spark, folder, "pages"), URL_RULES, F.when(F.col("html") != "", good))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and the hidden Markov model."""
    docs = read_table(spark, folder, "documents")
    scored = hmm.score(docs.select("doc_id", "text", (_fold(docs["doc_id"], 7) != 2).alias("training")))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers and names."""
    return templates.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "share", "exact")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return tag_paths.extract(read_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as tokenizer pieces, and the text they decode to."""
    return pieces.encode_and_decode(read_table(spark, folder, "documents"), pieces_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("doc.id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every 20th vector."""
    return projections.neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def shared_conversation_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, after up to 8 first turns of each were taken from a neighbour.

    That gives every fifth conversation's opening to the four after it, as
    when one prompt is answered several times.
    """
    conv = F.col("conv_id")
    return conversation_trie.shared_starts(read_table(spark, folder, "conversations"), donor=conv - conv % 5,
                                           borrowed=F.crc32(conv.cast("string")) % 9, most=8)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster after three rounds of exact k-means on whole numbers."""
    return pivots.cluster(read_table(spark, folder, "embeddings"))
