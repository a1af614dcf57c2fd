"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimwright.specs import render_spec_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "ka ki ku ta te to ra ri ro na ni".split(),
    "south": "mo mé lu la lé bo bu sa so ñe ña".split(),
    "east": "жа жи ду да до ве во ля лю ше ши".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """_rank _route bucket cell copy doc dropped guess host key label leader lines
    lot metadata n n_links n_tokens node part probability rank row score selected wrapper""".split()


def prose(seed: int, n_words: int = 60, lang: str = "north") -> str:
    """Generate random text in a synthetic language, with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def doc(
    doc_id: int | None, text: str | None, lang: str | None = "north", source="web"
) -> tuple:
    """Build a row for the `documents` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    doc(9001, None),
    doc(9002, ""),
    doc(9003, " \t\r\n\x0b\x0c\n"),
    doc(9004, "12 + 34 = 46!"),
    doc(9005, "Kata", None, None),
    doc(9006, "Kata  ROni ka \x00 🙂 İ\u0085é <|endoftext|>  ta\r\n"),
    doc(9007, prose(1, 60_000)),
    doc(9008, "kata" * 2_000),
    doc(9009, prose(2)),
    doc(9009, prose(2)),
    doc(9009, prose(3)),
    doc(None, prose(4)),
    doc(None, None, None, None),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows or a DataFrame to a deterministically sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def groups_of(n_nodes: int, has_edge: Callable[[int, int], bool]) -> list[set[int]]:
    """Return each node's connected component, computed by checking all pairs."""
    components = [{node} for node in range(n_nodes)]
    for left, right in combinations(range(n_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def get_component_min_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the smallest non-null ID in each node's connected component."""
    components = groups_of(len(ids), has_edge)
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def run_reference_query(
    query_name: str, data_dir: Path | str, table_name: str
) -> pa.Table:
    """Run the named reference query in DuckDB against one table in `data_dir`."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(render_spec_sql(query_name)).to_arrow_table()
