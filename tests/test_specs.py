"""Tests that query results match their SQL specifications."""

import pytest

from claimwright.catalog import get_all_queries
from claimwright.specs import has_spec

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name in QUERIES if has_spec(name)]
INEXACT_QUERIES = [name for name in QUERIES if not has_spec(name)]


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_estimates_and_models_accept_empty_tables(in_parallel, folders, name):
    rows = in_parallel(
        lambda spark, name: QUERIES[name](spark, folders["empty"]).collect()
    )
    assert len(rows) == (8 if name == "risk_score_calibration" else 0)
