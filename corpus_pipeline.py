"""From raw documents to packed training sequences.

Each stage works on what the one before kept, written as Parquet in between, so
a lost executor costs a part of one stage and not the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.decontamination import drop_contaminated
from shopfloor.llm.exact_dedup import drop_exact_copies
from shopfloor.llm.ngram_join import drop_near_copies
from shopfloor.llm.packing import TOKENIZER, pack_documents
from shopfloor.llm.perplexity import judge_documents, trusted_ids
from shopfloor.llm.tokens import tokenizer_file
from shopfloor.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    trusted = trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_documents(docs, trusted).where("kept").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("decontamination", keep_unseen_by_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns what the last one gives."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
