"""Tests for passthrough columns Spark cannot hash or sort, on skewed data that needs salting."""

import pytest
from pyspark.sql.functions import array, create_map, lit, to_variant_object

from claimwright.llm.extraction import extract_main_text, learn_wrappers
from claimwright.llm.language import filter_by_language_score, learn_languages
from claimwright.llm.lines import clean_lines
from claimwright.llm.mixing import Margin, Mixture, sample_mixture
from claimwright.llm.near_duplicates import drop_near_duplicates
from claimwright.llm.simhash import fingerprint, cluster_near_duplicates
from tests.llm.support import CONFLICTING_COLUMN_NAMES, doc, prose, table

OPERATORS = {
    "languages": lambda docs: filter_by_language_score(docs, learn_languages(docs)),
    "lines": lambda docs: clean_lines(docs, max_broadcast_bytes=0).select("doc.*"),
    "classes": lambda docs: cluster_near_duplicates(
        docs.withColumn("fingerprint", fingerprint("text"))
    ),
    "mixing": lambda docs: sample_mixture(
        docs, Mixture([Margin("source")], token_share=1)
    ),
    "copies": drop_near_duplicates,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_maps_variants_and_dotted_names_pass_through(in_parallel, operator):
    def run_operator(spark, operator):
        docs = table(spark, [doc(i, prose(max(i, 19))) for i in range(60)] * 2)
        tags = create_map(lit("id"), "doc_id")
        extra_columns = {
            "tags": tags,
            "crawl.log": array(tags),
            "raw": to_variant_object(tags),
        }
        result = OPERATORS[operator](docs.withColumns(extra_columns))
        return result.selectExpr(
            "doc_id", "tags.id", "`crawl.log`[0].id", "raw:id::long"
        ).collect()

    expected_ids = (
        [0, *range(20, 60)] if operator == "copies" else sorted([*range(60)] * 2)
    )
    assert sorted(map(tuple, in_parallel(run_operator))) == [
        (i,) * 4 for i in expected_ids
    ]


def test_ignores_extra_columns_in_stored_wrappers(spark):
    page = 1, "https://site.example/1", "<article><p>Kata roni.</p></article>"
    pages = spark.createDataFrame([page], "page_id long, url string, html string")
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, *pages.columns], lit("extra")
    )
    result = extract_main_text(pages, learn_wrappers(pages).withColumns(extra_columns))
    assert result.collect() == [(*page[:2], "Kata roni.")]
