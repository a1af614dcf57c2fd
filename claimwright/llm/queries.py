"""Predefined corpus jobs over the `documents`, `pages`, `embeddings` and `labels` in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    sha2,
    size,
)

from claimwright.llm.documents import is_holdout, read_table
from claimwright.llm.embeddings import find_near_duplicate_vectors
from claimwright.llm.extraction import extract_main_text
from claimwright.llm.language import learn_languages
from claimwright.llm.language_model import score_documents, train_language_model
from claimwright.llm.lines import clean_lines
from claimwright.llm.mixing import balanced_mixture, plan_mixture
from claimwright.llm.near_duplicates import find_near_duplicate_groups
from claimwright.llm.packing import pack_documents
from claimwright.llm.quality import train_quality_model
from claimwright.llm.simhash import to_hex


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_holdout(folds=4)
    prediction = learn_languages(docs.filter(~held_out)).predict("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), capacity=1024)
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, group and representative flag."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and return per-document removal statistics."""
    return clean_lines(read_table(spark, sf_dir, "documents"), min_documents=10).select(
        "doc.doc_id",
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sampling probabilities and selection flags, balanced by source, language and topic."""
    plan = plan_mixture(read_table(spark, sf_dir, "documents"), balanced_mixture())
    dimensions = list(enumerate(("source", "lang", "topic")))
    values = (col("cell")[i].alias(name) for i, name in dimensions)
    targets = (
        col("target_shares")[i].alias(f"{name}_target") for i, name in dimensions
    )
    return plan.select(
        "doc_id", *values, "n_tokens", "probability", "selected", *targets
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_holdout(folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 3/4 of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_holdout(folds=4)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    length_bucket = floor(log2(coalesce("n_chars", length("text"))))
    scores = train_quality_model(docs, labels, metadata=[length_bucket]).score(docs)
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
