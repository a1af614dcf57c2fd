"""Main text extraction from web pages using per-host wrapper induction.

Each task aligns its pages into one partial wrapper per host. The partial wrappers are merged with a
two-stage salted aggregation, which handles skew (such as one host with a third of all pages) and
avoids shuffling HTML during training. Each page is then parsed with its host's wrapper, which
provides signals that a single page cannot: which text belongs to the template, which groups are
link lists, and where the site's main content usually appears.

Pages are parsed in full regardless of length or depth, and ties between regions go to the first.
Duplicate rows and rows with null ids each produce an output row, extra columns are ignored, and
empty input produces empty output.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import lru_cache, reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, pmod, regexp_extract, xxhash64

from claimwright.llm.markup import HEADING_TAGS, LAYOUT_TAGS, Element, parse_page
from claimwright.llm.tasks import Batches, chunk_by_size, map_batches, to_utf8_bytes
from claimwright.llm.wrappers import Pattern
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize

MAX_WRAPPER_PARTS = 2000

_WRAPPER_SCHEMA = "host string, wrapper string"
_SALTS = 64
_WRAPPER_SIZE_FACTOR = 4
_BYTES_PER_CHUNK = 16 << 20
_DOMINANT_SHARE = 2 / 3
_HINT_FACTOR = 4
_MAX_LINK_SHARE = 0.6
_MAX_BYLINE_CHARS = 40
_COMMENT_COUNT = re.compile(
    r"(\d+|no|one) (comments?|reply|replies|responses?)|(comments|replies) \(\d+\)",
    re.IGNORECASE,
)


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Learn one `wrapper` per `host` from `url` and `html`, serialised for `Pattern.from_json`.

    Each wrapper is pruned to its `MAX_WRAPPER_PARTS` most frequent parts. Content outside the
    wrapper is evaluated from its own page alone, so this limit does not drop any text.
    """
    pages_with_host = pages.select(_host(), to_utf8_bytes("html").alias("html")).filter(
        "host != ''"
    )
    wrappers = map_batches(pages_with_host, _learn_partial_wrappers, _WRAPPER_SCHEMA)
    for keys in (["host", pmod(xxhash64("wrapper"), lit(_SALTS))], ["host"]):
        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(partitioned, _merge_wrappers, _WRAPPER_SCHEMA)
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (one block per line) for each row.

    If `wrappers` is omitted, it is learned from `pages`. A page without a `url` or a wrapper for
    its host falls back to single-page extraction. Null or empty `html` produces empty text.
    Duplicate pages are detected, so their content is not misclassified as template text.
    """
    wrappers = (
        learn_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    pages_with_host = pages.select(
        "page_id", "url", _host(), to_utf8_bytes("html").alias("html")
    )
    joined = lookup(
        pages_with_host, wrappers, ["host"], hot=HotKeys.of(pages_with_host, "host")
    )
    return map_batches(
        joined, _extract_batches, f"{pages_with_host.schema[:2].toDDL()}, text string"
    )


def infer_wrapper(pages: Iterable[Element]) -> Pattern | None:
    """Infer a wrapper by aligning pages incrementally, or return None if no page has text.

    The wrapper size is capped at a small multiple of the largest page. Otherwise, names that vary
    between pages would make each alignment slower than the last.
    """
    wrapper, max_parts = None, 0
    for pattern in (Pattern.of_page(page) for page in pages if page.parts):
        max_parts = min(
            max(max_parts, _WRAPPER_SIZE_FACTOR * pattern.size()), MAX_WRAPPER_PARTS
        )
        wrapper = (wrapper.generalise(pattern) if wrapper else pattern).prune(max_parts)
    return wrapper


def get_article_text(page: Element, wrapper: Pattern) -> str:
    """Find the element containing the article and return its text blocks, one per line."""
    region, pattern, titles = page, wrapper, []
    while region.tag != "article":
        parts = [
            (part, subpattern)
            for part, subpattern in pattern.match(region)
            if not part.is_furniture
        ]
        main_idx = _find_dominant_part(parts, at_top=region is page)
        if main_idx is None:
            break
        if not parts[main_idx][0].has_title:
            titles = [
                text for part in parts[:main_idx] for text in _iter_titles(*part)
            ][-1:] or titles
        region, pattern = parts[main_idx]
    if region.parts and region.parts[0].tag == "h2":
        titles = (
            []
        )  # The article has its own title, so the preceding one is the site name.
    if region.tag != "article":
        region = _remove_comment_thread(region, pattern)
    return "\n".join(
        [
            *titles,
            *_iter_text_blocks(
                region, pattern, region.tag == "article", region is page
            ),
        ]
    )


def _remove_comment_thread(region: Element, pattern: Pattern) -> Element:
    """Remove unmarked reader comments: an optional list of bylined records after the body text."""
    parts = [
        (part, subpattern)
        for part, subpattern in pattern.match(region)
        if not part.is_furniture
    ]
    if not any(
        subpattern.prose and part.tag not in HEADING_TAGS
        for part, subpattern in parts[:-1]
    ):
        return region
    last, subpattern = parts[-1]
    is_list = (
        last.tag in ("div", "section")
        and subpattern.optional
        and subpattern.has_records
    )
    if not (is_list and all(map(_has_byline, last.parts))):
        return region
    return replace(region, parts=[part for part in region.parts if part is not last])


def _has_byline(record: Element) -> bool:
    """Check for a short leading line (e.g. a name, but not a section heading) followed by text."""
    if (
        record.tag != "div"
        or len(record.parts) < 2
        or record.parts[0].tag in ("h1", "h2", "h3")
    ):
        return False
    first = record.parts[0]
    while first.parts:
        first = first.parts[0]
    return len(first.text) <= _MAX_BYLINE_CHARS


def _find_dominant_part(
    parts: list[tuple[Element, Pattern]], at_top: bool
) -> int | None:
    """Return the index of the part containing the entire article, or None if there is none."""
    weights = [
        pattern.prose
        / pattern.pages
        * _HINT_FACTOR ** (any(_iter_titles(part, pattern)) + part.has_landmark)
        for part, pattern in parts
    ]
    has_both_hints = [part.has_title and part.has_landmark for part, _ in parts]
    best_idx = max(
        range(len(parts)), key=lambda i: (has_both_hints[i], weights[i]), default=None
    )
    if best_idx is None or has_both_hints[best_idx]:
        return best_idx
    candidate, pattern = parts[best_idx]
    if candidate.tag not in LAYOUT_TAGS or weights[best_idx] <= _DOMINANT_SHARE * sum(
        weights
    ):
        return None
    siblings = [pair for i, pair in enumerate(parts) if i != best_idx and weights[i]]
    is_repeated = any(
        other is pattern or part.tag == candidate.tag == "section"
        for part, other in siblings
    )
    has_prose_sibling = not at_top and any(
        part.tag not in LAYOUT_TAGS for part, _ in siblings
    )
    return (
        best_idx
        if candidate.has_landmark or not (is_repeated or has_prose_sibling)
        else None
    )


def _iter_titles(element: Element, pattern: Pattern) -> Iterator[str]:
    if element.tag == "h1":
        yield from _iter_text_blocks(element, pattern)
    elif element.has_title:
        for part in pattern.match(element):
            yield from _iter_titles(*part)


def _iter_text_blocks(
    element: Element,
    pattern: Pattern,
    in_article: bool = False,
    is_whole_page: bool = False,
) -> Iterator[str]:
    """Yield the article's text blocks, keeping only the title from its header."""
    for part, subpattern in pattern.match(element):
        if part.text:
            if not subpattern.is_template(part.text):
                yield part.text
        elif part.is_furniture:
            if part.is_header and not is_whole_page:
                yield from _iter_titles(part, subpattern)
        elif part.has_title or not _is_boilerplate(part, subpattern, in_article):
            yield from _iter_text_blocks(part, subpattern, in_article, is_whole_page)


def _is_boilerplate(element: Element, pattern: Pattern, in_article: bool) -> bool:
    """Return whether the element is a link list or a comment section.

    Comments are detected as nested articles, content under a comment-count heading, or records
    under a template heading shared by every page.
    """
    if in_article and element.tag == "article":
        return True
    if element.tag not in LAYOUT_TAGS and element.tag not in ("ol", "ul"):
        return False
    first, subpattern = next(pattern.match(element))
    if first.tag in HEADING_TAGS and _COMMENT_COUNT.fullmatch(first.parts[0].text):
        return True
    has_fixed_heading = first.tag in HEADING_TAGS and not any(
        _iter_text_blocks(first, subpattern)
    )
    return (
        pattern.link_share > _MAX_LINK_SHARE
        or has_fixed_heading
        and pattern.has_records
    )


def _host() -> Column:
    host_regex = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return regexp_extract(lower(coalesce("url", lit(""))), host_regex, 1).alias("host")


def _parse(html: pa.Scalar) -> Element:
    return parse_page(html.as_py().decode(errors="replace"))


def _to_record_batch(wrappers: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in wrappers], pa.string()) for i in (0, 1)]
    return pa.record_batch(columns, ["host", "wrapper"])


def _learn_partial_wrappers(batches: Batches) -> Batches:
    hosts_and_html = (
        zip(batch["host"].to_pylist(), batch["html"], strict=True) for batch in batches
    )
    pages = chain.from_iterable(hosts_and_html)
    for chunk in chunk_by_size(
        pages, lambda page: page[1].as_buffer().size + 256, _BYTES_PER_CHUNK
    ):
        by_host = groupby(sorted(chunk, key=itemgetter(0)), itemgetter(0))
        wrappers = [
            (host, infer_wrapper(_parse(html) for _, html in rows))
            for host, rows in by_host
        ]
        yield _to_record_batch(
            [(host, wrapper.to_json()) for host, wrapper in wrappers if wrapper]
        )


def _merge_wrappers(batches: Batches) -> Batches:
    def merge_group(rows: Iterator[dict]) -> str:
        wrappers = (Pattern.from_json(row["wrapper"]) for row in rows)
        return reduce(
            lambda a, b: a.generalise(b).prune(MAX_WRAPPER_PARTS), wrappers
        ).to_json()

    by_host = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("host")
    )
    wrappers = ((host, merge_group(rows)) for host, rows in by_host)
    return map(
        _to_record_batch,
        chunk_by_size(wrappers, lambda row: len(row[1]), _BYTES_PER_CHUNK),
    )


def _extract_batches(batches: Batches) -> Batches:
    load_wrapper = lru_cache(maxsize=256)(Pattern.from_json)
    for batch in batches:
        texts = [
            get_article_text(
                page,
                (
                    load_wrapper(wrapper.as_py())
                    if wrapper.is_valid
                    else Pattern.of_page(page)
                ),
            )
            for page, wrapper in zip(
                map(_parse, batch["html"]), batch["wrapper"], strict=True
            )
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
