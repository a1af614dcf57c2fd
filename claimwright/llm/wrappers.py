"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Each page starts as a wrapper that matches only that page. Two wrappers are generalised into one by
aligning them and resolving each mismatch (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001):

* Different texts at the same position become a text slot.
* Tags that repeat the preceding tags become a repeated group.
* Any other tags present on only one side become optional.

A wrapper can be merged with another wrapper as well as with a page, so the pages of a site can be
distributed across tasks.
"""

import json
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice

from xxhash import xxh3_64_intdigest

from claimwright.llm.markup import FLOW_TAGS, LAYOUT_TAGS, TEXT, Element

_GROUP = "#group"
_POSITIONAL_TAGS = LAYOUT_TAGS - {"article"}
_LOOK_AHEAD = 64
_LOOK_BACK = 6
_MIN_SUPPORTING_PAGES = 3


@dataclass
class Slot:
    """Statistics for the text observed at one position in a wrapper.

    `constants` maps hash to length for the texts found at this position on every page. They count
    as template text once enough distinct pages, whose fingerprints are in `witnesses`, share them.
    """

    chars: int
    link_chars: int
    constants: dict[int, int]
    witnesses: list[int]

    @property
    def template(self) -> dict[int, int]:
        """The constants if enough distinct pages support them, otherwise an empty dict."""
        return self.constants if len(self.witnesses) >= _MIN_SUPPORTING_PAGES else {}


@dataclass
class Pattern:
    """A tag, group or text slot, with its page count (`pages`) and occurrence count (`times`)."""

    symbol: str
    parts: list["Pattern"] = field(default_factory=list)
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    times: int = 1

    @classmethod
    def of_page(cls, page: Element) -> "Pattern":
        """Build the wrapper for a single page or one of its subtrees.

        Duplicate pages are identified by their headings, falling back to their longest text.
        """
        texts = list(_iter_content_texts(page))
        headings = "\n".join(text for tag, text in texts if tag in ("h1", "h2"))
        longest_text = max((text for _, text in texts), key=len, default="")
        return _element_to_pattern(page, _hash_text(headings or longest_text))

    @classmethod
    def from_json(cls, json_str: str) -> "Pattern":
        """Deserialise a wrapper produced by `to_json`."""

        def decode(symbol: str, parts: list, slot: list | None, *rest) -> "Pattern":
            slot = slot and Slot(slot[0], slot[1], dict(slot[2]), slot[3])
            return cls(symbol, [decode(*part) for part in parts], slot, *rest)

        return decode(*json.loads(json_str))

    def to_json(self) -> str:
        """Serialise the wrapper as nested JSON arrays."""

        def encode(node: "Pattern | Slot") -> list:
            if isinstance(node, Slot):
                return [
                    node.chars,
                    node.link_chars,
                    list(node.constants.items()),
                    node.witnesses,
                ]
            flags = [node.optional, node.repeated]
            return [node.symbol, node.parts, node.slot, *flags, node.pages, node.times]

        return json.dumps(self, default=encode, separators=(",", ":"))

    def __str__(self) -> str:
        inner = f"({' '.join(map(str, self.parts))})" if self.parts else ""
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"{self.symbol.removeprefix(_GROUP)}{inner}{quantifier}"

    def generalise(self, other: "Pattern") -> "Pattern":
        """Extend this wrapper to also match the pages of `other`, which must not be reused."""
        return _merge_patterns(self, other, same_pages=False)

    def size(self) -> int:
        """Return the total number of nodes in the tree."""
        return sum(1 for _ in self._walk())

    def prune(self, max_parts: int) -> "Pattern":
        """Drop the nodes with the lowest page counts until at most `max_parts` remain."""
        page_counts = sorted((part.pages for part in self._walk()), reverse=True)
        if len(page_counts) > max_parts:
            for node in self._walk():
                node.parts = [
                    part for part in node.parts if part.pages > page_counts[max_parts]
                ]
        return self

    def match(self, element: Element) -> Iterator[tuple[Element, "Pattern"]]:
        """Yield each child of `element` with its matching pattern, or a new one if none matches."""
        start = 0
        for child in element.parts:
            for index in range(start, min(start + _LOOK_AHEAD, len(self.parts))):
                if member := _find_compatible_member(
                    _members(self.parts[index]), child
                ):
                    start = index + (not self.parts[index].repeated)
                    yield child, member
                    break
            else:
                yield child, Pattern.of_page(child)

    def is_template(self, text: str) -> bool:
        """Return whether `text` appears in this slot on every page of the site."""
        return bool(self.slot.template) and _hash_text(text) in self.slot.template

    @cached_property
    def prose(self) -> float:
        """The character count across all pages, excluding links and template text.

        Repeated records, such as comments or teasers, count as one record per page.
        """
        if self.slot:
            template_chars = self.pages * sum(self.slot.template.values())
            return max(self.slot.chars - self.slot.link_chars - template_chars, 0)
        weight = self.pages / self.times if self._is_record() else 1
        return weight * sum(part.prose for part in self.parts)

    @cached_property
    def link_share(self) -> float:
        """The link density: the fraction of characters inside links."""
        slots = [part.slot for part in self._walk() if part.slot]
        return sum(slot.link_chars for slot in slots) / max(
            sum(slot.chars for slot in slots), 1
        )

    @cached_property
    def has_records(self) -> bool:
        """Whether this subtree contains repeated records."""
        return any(part._is_record() for part in self._walk())

    def _is_record(self) -> bool:
        has_fields = len(self.parts) > 1 or any(part.repeated for part in self.parts)
        return (
            self.times > self.pages
            and has_fields
            and _tag(self) in ("article", "div", "li")
        )

    def _walk(self) -> Iterator["Pattern"]:
        yield self
        for part in self.parts:
            yield from part._walk()


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"))


def _tag(pattern: Pattern) -> str:
    return pattern.symbol.partition(".")[0]


def _members(node: Pattern | Element) -> list:
    return node.parts if node.symbol == _GROUP else [node]


def _iter_content_texts(element: Element) -> Iterator[tuple[str, str]]:
    """Yield (parent tag, text) for each text node outside boilerplate elements."""
    for part in element.parts:
        if part.text:
            yield element.tag, part.text
        elif not part.is_furniture:
            yield from _iter_content_texts(part)


def _element_to_pattern(element: Element, page_hash: int) -> Pattern:
    """Convert an element tree to a pattern, collapsing repeated children.

    Unnamed layout elements are identified by position, so they are only collapsed on a mismatch.
    """
    if element.text:
        length = len(element.text)
        constants = {_hash_text(element.text): length}
        return Pattern(
            TEXT, slot=Slot(length, element.link_chars, constants, [page_hash])
        )
    pattern = Pattern(element.symbol)
    pending = deque(
        ()
        if element.is_furniture
        else (_element_to_pattern(p, page_hash) for p in element.parts)
    )
    while pending:
        if pending[0].symbol in _POSITIONAL_TAGS or not _collapse_repeats(
            pattern.parts, pending
        ):
            pattern.parts.append(pending.popleft())
    return pattern


def _is_compatible(left: Pattern, right: Pattern | Element) -> bool:
    """Return whether two nodes can merge. Unnamed layout elements must share a leading symbol."""
    if _GROUP in (left.symbol, right.symbol):
        return any(
            _find_compatible_member(_members(left), member)
            for member in _members(right)
        )
    if left.symbol != right.symbol or left.symbol not in ("div", "td"):
        return left.symbol == right.symbol
    return not _leading_symbols(left).isdisjoint(_leading_symbols(right))


def _leading_symbols(node: Pattern | Element) -> set[str]:
    symbols = set()
    for part in node.parts:
        symbols.update(member.symbol for member in _members(part))
        if isinstance(part, Element) or not part.optional:
            break
    return symbols


def _find_compatible_member(
    members: Sequence[Pattern], target: Pattern | Element
) -> Pattern | None:
    return next((member for member in members if _is_compatible(member, target)), None)


def _distance_to_match(target: Pattern, pending: deque[Pattern]) -> int:
    lookahead = enumerate(islice(pending, _LOOK_AHEAD))
    return next(
        (i for i, part in lookahead if _is_compatible(target, part)), _LOOK_AHEAD
    )


def _align(
    left: deque[Pattern], right: deque[Pattern], same_pages: bool
) -> list[Pattern]:
    aligned: list[Pattern] = []
    while left or right:
        if left and right and _is_compatible(left[0], right[0]):
            matched = _consume_matching(right[0], left)
            aligned.append(
                _merge_patterns(matched, _consume_matching(matched, right), same_pages)
            )
            continue
        # Advance the side whose next node matches further ahead on the other side, or not at all.
        unmatched = left or right
        if (
            left
            and right
            and _distance_to_match(right[0], left) > _distance_to_match(left[0], right)
        ):
            unmatched = right
        if not _collapse_repeats(aligned, unmatched):
            unmatched[0].optional = True
            aligned.append(unmatched.popleft())
    return aligned


def _consume_matching(pattern: Pattern, pending: deque[Pattern]) -> Pattern:
    """Pop the next node, or pop several as a group if they match the group `pattern`."""
    if pattern.symbol == _GROUP and _matches_prefix(pattern.parts, pending):
        return Pattern(_GROUP, [pending.popleft() for _ in pattern.parts])
    return pending.popleft()


def _matches_prefix(members: Sequence[Pattern], nodes: Sequence[Pattern]) -> bool:
    prefix = [part for part in islice(nodes, len(members)) if part.symbol != _GROUP]
    return len(prefix) == len(members) and all(map(_is_compatible, members, prefix))


def _collapse_repeats(aligned: list[Pattern], pending: deque[Pattern]) -> bool:
    """Collapse consecutive repeats into one group if `pending` repeats the tail of `aligned`.

    Paragraphs, headings and lists may alternate in any order; other nodes must repeat in full.
    Return whether anything was collapsed.
    """
    lookback = reversed(range(max(len(aligned) - _LOOK_BACK, 0), len(aligned)))
    start = next((i for i in lookback if _is_compatible(aligned[i], pending[0])), None)
    if start is None:
        return False
    members = [member for part in aligned[start:] for member in _members(part)]
    is_flow = all(member.slot or _tag(member) in FLOW_TAGS for member in members)
    if not (start == len(aligned) - 1 or is_flow or _matches_prefix(members, pending)):
        return False
    repeats = [_members(_consume_matching(Pattern(_GROUP, members), pending))]
    size = len(members)
    while start >= size and _matches_prefix(members, aligned[start - size : start]):
        start -= size
        repeats.append(aligned[start : start + size])
    optional = all(part.optional for part in aligned[start:])
    for repeat in repeats:
        aligned[start:] = [_build_repeated_group(members, repeat, same_pages=True)]
    aligned[start].optional = optional
    return True


def _build_repeated_group(
    members: list[Pattern], repeat: list[Pattern], same_pages: bool
) -> Pattern:
    symbols_match = [member.symbol for member in members] == [
        member.symbol for member in repeat
    ]
    for other in repeat:
        if matched := _find_compatible_member(members, other):
            _merge_patterns(matched, other, same_pages)
        else:
            members.append(other)
    if len(members) == 1:
        members[0].repeated = True
        return members[0]
    for member in members:
        member.optional |= not symbols_match
    pages = max((member.pages for member in members), default=1)
    return Pattern(_GROUP, members, repeated=True, pages=pages)


def _merge_patterns(left: Pattern, right: Pattern, same_pages: bool) -> Pattern:
    """Merge two compatible nodes. With `same_pages`, `right` repeats `left` on the same pages."""
    optional = left.optional or right.optional
    if _GROUP in (left.symbol, right.symbol):
        left = _build_repeated_group(_members(left), _members(right), same_pages)
    else:
        if left.slot:
            _merge_slots(left, right, same_pages)
        left.parts = _align(deque(left.parts), deque(right.parts), same_pages)
        left.repeated |= right.repeated
        left.pages = (
            max(left.pages, right.pages) if same_pages else left.pages + right.pages
        )
        left.times += right.times
    left.optional = optional
    return left


def _merge_slots(left: Pattern, right: Pattern, same_pages: bool) -> None:
    slot, other = left.slot, right.slot
    slot.chars += other.chars
    slot.link_chars += other.link_chars
    if not same_pages:
        slot.constants = dict(sorted(slot.constants.items() & other.constants.items()))
        slot.witnesses = sorted({*slot.witnesses, *other.witnesses})[
            :_MIN_SUPPORTING_PAGES
        ]
    elif left.pages == right.pages:
        slot.constants.update(other.constants)
