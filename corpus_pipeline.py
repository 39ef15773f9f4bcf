"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it left, as a table with the
columns doc_id, text, lang, source and n_chars, and returns such a table; the
last one adds token ids. ``run`` stores every stage's result as Parquet in the
shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm import bpe, decontaminate, linededup, nearjoin, quality
from semtab.llm.stored import stored
from semtab.session import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(df: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return df.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def clean_only(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for neither junk nor toxic."""
    return _documents(quality.judge(docs, read_table(spark, folder, "labels")).where("kind = 'clean'"))


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that at least ten of them share."""
    return _documents(linededup.drop_common_lines(docs, linededup.build_index(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _documents(nearjoin.near_copies(docs).where("kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with every benchmark passage cut out."""
    return _documents(decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"), cut=True))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the token ids of their text, and the text that the ids decode to."""
    return bpe.encode(docs, bpe.word_tokenizer_file(), decoded="decoded")


STAGES = [
    ("quality classifier", clean_only),
    ("line dedup", without_common_lines),
    ("near-duplicate join", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("token encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
