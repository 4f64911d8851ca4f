"""From raw documents to tokenized training data, in five stages.

Each stage takes all documents that the one before kept and writes its result
as Parquet under the session's shared checkpoint folder, so a lost executor
or a restart never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubpulse.llm import line_windows, pieces, quality_rules, simhash, templates
from hubpulse.llm.queries import pieces_file
from hubpulse.session import new_work_dir
from hubpulse.sources.tables import read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three lines that occurred earlier in the corpus."""
    return line_windows.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, length=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table in ``folder``."""
    return templates.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as tokenizer pieces, with the text they decode to."""
    return pieces.encode_and_decode(docs, pieces_file())


STAGES = [
    ("quality rules", filter_by_rules),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
