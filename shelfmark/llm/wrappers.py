"""Wrapper induction: infer the common layout of a host's pages by simple tree matching (Yang, 1991).

A wrapper is a tree of *slots*. In a single-page wrapper, siblings with the same structure, such as paragraphs,
share a slot. Wrappers are merged by tree alignment, so any number of pages can be reduced to one wrapper, in any
grouping. Text that is constant across a slot's pages is template; text that varies is content.
"""

import json
import zlib
from dataclasses import dataclass, field

from shelfmark.llm.dom import Block, Element

# Maximum number of distinct page checksums tracked per slot.
WITNESSES = 3


@dataclass
class Slot:
    """A node in a layout tree, with totals aggregated over the pages that contain it.

    ``constants`` holds the checksum and length of each block common to all those pages at this node. ``witnesses``
    holds up to ``WITNESSES`` distinct page checksums. ``blocks`` is populated only for single-page wrappers.
    """

    label: str
    n_pages: int
    n_elements: int
    n_chars: int
    link_chars: int
    constants: set[tuple[int, int]]
    witnesses: list[int]
    children: list["Slot"]
    blocks: list[Block] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> list["Slot"]:
        """Return this slot and its descendants in breadth-first order."""
        slots = [self]
        for slot in slots:
            slots += slot.children
        return slots


def checksum(block: Block) -> tuple[int, int]:
    """Return the CRC-32 and length that identify a block's text."""
    return zlib.crc32(block.text.encode()), len(block.text)


def _get_shape(element: Element) -> int:
    element.shape = hash(
        (element.label, *dict.fromkeys(map(_get_shape, element.children)))
    )
    return element.shape


def _build_slot(elements: list[Element]) -> Slot:
    blocks, children_by_shape = [], {}
    for element in elements:
        blocks += element.blocks
        for child in element.children:
            children_by_shape.setdefault(child.shape, []).append(child)
    children = list(map(_build_slot, children_by_shape.values()))
    slot = Slot(
        elements[0].label,
        1,
        len(elements),
        0,
        0,
        set(map(checksum, blocks)),
        [],
        children,
        blocks,
    )
    for block in blocks:
        slot.n_chars += len(block.text)
        slot.link_chars += block.link_chars
    return slot


def build_page_wrapper(root: Element) -> Slot:
    """Build the wrapper for a single page."""
    _get_shape(root)
    wrapper = _build_slot([root])
    slots = wrapper.walk()
    page_checksums = [sum(crc for slot in slots for crc, _ in slot.constants)]
    for slot in slots:
        slot.witnesses = page_checksums
    return wrapper


# The size of the maximum matching of two trees, plus the indices and sub-alignment of each matched child pair.
Alignment = tuple[int, list[tuple[int, int, "Alignment"]]]
ROOTS_ONLY: Alignment = (1, [])


def align(slot: Slot, other: Slot) -> Alignment:
    """Find the maximum matching of same-label slots that preserves ancestry and order (simple tree matching)."""
    if not slot.children or not other.children:
        return ROOTS_ONLY
    scores = [[0] * (len(other.children) + 1)]
    child_alignments = {}
    other_labels = {other_child.label for other_child in other.children}
    for i, child in enumerate(slot.children):
        if child.label not in other_labels:
            scores.append(scores[-1])
            continue
        prev_row, row = scores[-1], [0]
        for j, other_child in enumerate(other.children):
            score = max(row[j], prev_row[j + 1])
            if child.label == other_child.label:
                child_alignments[i, j] = align(child, other_child)
                score = max(score, prev_row[j] + child_alignments[i, j][0])
            row.append(score)
        scores.append(row)

    pairs = []
    i = len(slot.children)
    j = len(other.children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j, child_alignments[i, j]))
    return 1 + scores[-1][-1], pairs[::-1]


def _merge_aligned(wrapper: Slot, other: Slot, alignment: Alignment) -> None:
    wrapper.n_pages += other.n_pages
    wrapper.n_elements += other.n_elements
    wrapper.n_chars += other.n_chars
    wrapper.link_chars += other.link_chars
    wrapper.constants &= other.constants
    if len(wrapper.witnesses) < WITNESSES:
        wrapper.witnesses = sorted({*wrapper.witnesses, *other.witnesses})[:WITNESSES]
    children, start, other_start = [], 0, 0
    for i, j, child_alignment in alignment[1]:
        _merge_aligned(wrapper.children[i], other.children[j], child_alignment)
        children += (
            wrapper.children[start:i]
            + other.children[other_start:j]
            + [wrapper.children[i]]
        )
        start, other_start = i + 1, j + 1
    wrapper.children = (
        children + wrapper.children[start:] + other.children[other_start:]
    )


def without_text(wrapper: Slot) -> Slot:
    """Drop a page wrapper's text blocks in place, since merging needs only their totals and checksums."""
    for slot in wrapper.walk():
        slot.blocks = []
    return wrapper


def merge(wrapper: Slot, other: Slot) -> Slot:
    """Merge two wrappers, keeping unmatched slots as optional. Both inputs are consumed and must not be reused."""
    _merge_aligned(wrapper, other, align(wrapper, other))
    return wrapper


def dumps(wrapper: Slot) -> str:
    """Serialize a wrapper to JSON."""

    def encode(slot: Slot) -> list:
        totals = [slot.n_pages, slot.n_elements, slot.n_chars, slot.link_chars]
        return [
            slot.label,
            *totals,
            sorted(slot.constants),
            slot.witnesses,
            list(map(encode, slot.children)),
        ]

    return json.dumps(encode(wrapper), separators=(",", ":"))


def loads(stored: str) -> Slot:
    """Deserialize a wrapper from the JSON produced by :func:`dumps`."""

    def decode(fields: list) -> Slot:
        *scalar_fields, constants, page_checksums, children = fields
        return Slot(
            *scalar_fields,
            set(map(tuple, constants)),
            page_checksums,
            list(map(decode, children))
        )

    return decode(json.loads(stored))
