"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the columns of `documents`.

Texts are never truncated. The first stage drops texts that are null or contain no letters, and the
third deduplicates them, keeping the smallest ID. Null IDs and sources are passed through like any
other value. Extra columns reach the last stage unchanged regardless of their names, and empty input
produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from claimwright.llm.documents import read_table
from claimwright.llm.language import filter_by_language_score, learn_languages
from claimwright.llm.lines import drop_common_lines
from claimwright.llm.mixing import balanced_mixture, sample_mixture
from claimwright.llm.near_duplicates import drop_near_duplicates
from claimwright.llm.packing import pack_documents
from claimwright.storage import materialize, rematerialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Detect `lang` from the text and drop documents that match none of the corpus languages."""
    return filter_by_language_score(docs, learn_languages(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more documents."""
    cleaned = drop_common_lines(docs, min_documents=10)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic."""
    return sample_mixture(docs, balanced_mixture())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens."""
    return pack_documents(docs, capacity=1024).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents` and return the packed chunks.

    Each stage's output is materialized to shared Parquet storage. Its files are released once the
    next stage is written, so at most two outputs are stored at a time.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = rematerialize(docs, stage(spark, docs, sf_dir))
    return docs
