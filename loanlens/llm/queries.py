"""The corpus operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.chat import rotate_perspectives
from loanlens.llm.decontaminate import find_contamination
from loanlens.llm.factors import remove_repeated_passages
from loanlens.llm.filter_audit import audit_filters
from loanlens.llm.jaccard import similarity_join
from loanlens.llm.phrases import mine_collocations
from loanlens.llm.pieces import encode_pieces
from loanlens.llm.pseudonyms import pseudonymize
from loanlens.llm.quality import ablation_report, passes, quality_ledger
from loanlens.llm.secrets import scan_secrets
from loanlens.llm.shards import assign_shards
from loanlens.llm.storage import stored
from loanlens.llm.substrings import remove_repeated_substrings
from loanlens.llm.token_files import read_token_checksums, write_token_files

#: Names the key for pseudonyms; a deployment sets its own secret in the session.
PSEUDONYM_KEY_SETTING = "spark.loanlens.pseudonym.key"


#: Vocabulary files, found where TOKENIZER_DIR points in the process that opens them.
PIECE_MODEL = "$TOKENIZER_DIR/piece_bpe_32k.model"
BYTE_TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key; a random one is drawn where none is set, and holds as long as the session."""
    if not spark.conf.get(PSEUDONYM_KEY_SETTING, ""):
        spark.conf.set(PSEUDONYM_KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY_SETTING)


def pseudonymized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data, and how many values were replaced in each."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark), count_column="n_replaced")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into eight shards of near equal bytes."""
    return assign_shards(read_table(spark, base_dir, "documents"), shards=8)


def rotated_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of every document."""
    ledger = quality_ledger(read_table(spark, base_dir, "documents"), carry=["doc_id"])
    return ledger.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        passes("prose-1").alias("kept"),
        "failed_rules",
    )


def quality_rule_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the ledger of all documents and returns, per policy and rule, what it fails and what it alone rejects."""
    ledger = quality_ledger(read_table(spark, base_dir, "documents"), carry=["doc_id"])
    return ablation_report(stored(ledger, "quality-ledger"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids with seeded merge-dropout, and whether it decodes to the same text."""
    return encode_pieces(read_table(spark, base_dir, "documents"), PIECE_MODEL)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every document to token files, reads them back and returns where each lies and its checksum."""
    return read_token_checksums(write_token_files(read_table(spark, base_dir, "documents"), BYTE_TOKENIZER, END_ID))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many documents it is similar to itself."""
    return similarity_join(read_table(spark, base_dir, "documents"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, and where."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without the 100-byte strings that occur earlier in the corpus."""
    return remove_repeated_substrings(read_table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each of their orders, per source, and each filter's share over all orders."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without the 35-word passages that stand more than once in the corpus."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents")).drop("spans")


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(read_table(spark, base_dir, "documents"))
