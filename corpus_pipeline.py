"""Training corpus pipeline: quality filtering, near-duplicate removal, substring deduplication and sequence packing.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns.
Every stage accepts null, empty and very long texts, null and duplicate ids, and empty tables, and handles
them as documented by its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from clickloom.llm.jobs import PACKING_TOKENIZER, read_table
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality import fit_quality, is_held_out, filter_by_quality
from clickloom.llm.substrings import remove_duplicate_spans
from clickloom.llm.tasks import store, temp_column_name
from clickloom.llm.vocabularies import vocabulary_path

# Shorter duplicate spans, such as quotations or licence lines, occur in normal text and are kept.
MIN_DUPLICATE_WORDS = 50


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir`, excluding the 20% holdout, and keep documents that pass.

    If no document has a label, all are kept. Null text is scored as an empty string.
    """
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, fit_quality(docs, train_labels_df))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest doc_id.

    Duplicate rows are reduced to one. Documents with no words or a null doc_id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each duplicate span of 50 or more words from all but the first document that contains it.

    Documents that lose all their words are dropped, while those that had none are kept.
    `n_chars` is recomputed for shortened texts.
    """
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name not in ("doc_id", "text", "n_chars")
    }
    deduped_df = remove_duplicate_spans(
        docs.withColumnsRenamed(temp_names),
        min_words=MIN_DUPLICATE_WORDS,
        max_words=MIN_DUPLICATE_WORDS,
    )
    is_unchanged = col("n_removed") == 0
    deduped_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.select(
        *(col(temp_names.get(name, name)).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per segment, with its token ids and their checksum."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = store(stage(spark, df, sf_dir), name)
    return df
