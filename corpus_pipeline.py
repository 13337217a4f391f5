"""From raw documents to token files: quality, near duplicates, test items, source mix, tokens.

Each stage takes (spark, docs, root), where ``root`` is the folder of tables, and returns the documents
that go on, with their columns.  The last one writes a token file and returns its documents' checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepay.llm import decontamination, mixing, near_duplicates, quality, token_files
from timepay.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{root}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return decontamination.without_test_items(docs, decontamination.halved(spark.read.parquet(f"{root}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Use each source's documents as often as its share asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token file and read its documents back."""
    return token_files.tokenized(docs, token_files.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_test_items),
    ("source mix", mix_sources),
    ("token file", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
