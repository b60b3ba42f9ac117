"""From raw documents to training data: quality rules, near copies, benchmark passages, personal data, pieces.

Each stage takes the documents that the one before it kept, as a stored table, and its decisions take effect: what it
rejects is gone for the next one. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.decontaminate import drop_contaminated
from loanlens.llm.jaccard import similarity_components
from loanlens.llm.pieces import encode_pieces
from loanlens.llm.pseudonyms import pseudonymize
from loanlens.llm.quality import passes, quality_ledger
from loanlens.llm.queries import PIECE_MODEL, pseudonym_key, read_table
from loanlens.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule, empty ones among them."""
    return quality_ledger(docs).where(passes("prose-1")).select("doc.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies (five-word shingles, similarity 0.8), keeps the document with the least id.

    Rows without an id stay, and rows that repeat an id stay or go together.
    """
    copies = similarity_components(docs, words=5, percent=80).where("component_id != doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonymize(docs, pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encodes each document as piece ids."""
    return encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_first_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
