"""Select a page's main text from the variable slots of its host's wrapper.

Menus, adverts and comments vary too, so the search descends from the root into the subtree with the most content
on average for this host. It stops when the article extends beyond that subtree.
"""

from collections.abc import Iterator

from shelfmark.llm.dom import HEADINGS, PROSE_TAGS, Block
from shelfmark.llm.wrappers import (
    ROOTS_ONLY,
    WITNESSES,
    Alignment,
    Slot,
    align,
    checksum,
)

# Minimum fraction of a host's pages that must contain a slot for it to count as part of the template.
MIN_TEMPLATE_FRACTION = 0.2
# Semantic elements that mark the main content, and the weight multiplier applied to their text.
LANDMARKS = frozenset({"article", "main"})
LANDMARK_WEIGHT = 20


def _find_template_blocks(
    host_slot: Slot, n_host_pages: int, in_article: bool
) -> set[tuple[int, int]]:
    """Return a slot's constant blocks if they occur on enough distinct pages.

    Two pages suffice if the blocks fill a slot outside the article. Elsewhere, two pages could match by chance.
    """
    fills_slot = (
        sum(length for _, length in host_slot.constants) * host_slot.n_pages
        == host_slot.n_chars
    )
    has_support = len(host_slot.witnesses) >= (
        2 if fills_slot and not in_article else WITNESSES
    )
    return (
        host_slot.constants
        if has_support and host_slot.n_pages >= MIN_TEMPLATE_FRACTION * n_host_pages
        else set()
    )


class _Part:
    """A page slot, scored using the matching slot in the host's wrapper.

    ``content`` holds the slot's own non-template blocks. ``weight`` is the average content length of its subtree,
    counting repeated records, such as comments or teasers, only once.
    """

    def __init__(
        self,
        own: Slot,
        host_slot: Slot,
        alignment: Alignment,
        n_host_pages: int,
        in_article: bool = False,
    ):
        self.label, self.tag = own.label, own.tag
        self.repeats = host_slot.n_elements / host_slot.n_pages
        in_article = in_article or self.tag == "article"
        is_menu = (
            not in_article
            and self.tag not in HEADINGS
            and 2 * host_slot.link_chars > host_slot.n_chars
        )
        self.content, self.weight = [], 0.0
        if host_slot.n_chars and not is_menu:
            template = _find_template_blocks(host_slot, n_host_pages, in_article)
            self.content = [
                block
                for block in own.blocks
                if not template or checksum(block) not in template
            ]
            self.weight = host_slot.n_chars / host_slot.n_pages - sum(
                length for _, length in template
            )
        self.has_landmark = self.tag in LANDMARKS
        self.has_headline = self.tag == "h1" and bool(self.content)
        self.has_body = self.tag not in HEADINGS and bool(self.content)

        matches = {
            j: (host_slot.children[i], child_alignment)
            for i, j, child_alignment in alignment[1]
        }
        self.parts: list[_Part] = []
        for j, child in enumerate(own.children):
            self._add(
                _Part(
                    child,
                    *matches.get(j, (child, ROOTS_ONLY)),
                    n_host_pages,
                    in_article
                )
            )
        if self.tag in LANDMARKS:
            self.weight *= LANDMARK_WEIGHT

    @property
    def is_whole(self) -> bool:
        """Whether this subtree has both a headline and body text, and so could be a complete article."""
        return self.has_headline and self.has_body

    def main_part(self) -> "_Part":
        """Return the deepest subtree that contains the whole article."""
        candidates = [part for part in self.parts if part.weight > 0]
        if self.tag == "article" or not candidates:
            return self
        top_candidate = max(
            candidates, key=lambda part: part.weight * (2 if part.is_whole else 1)
        )
        is_fragment = (
            top_candidate.tag in PROSE_TAGS
            or not (top_candidate.parts and top_candidate.has_body)
            or (self.content and not top_candidate.is_whole)
            or any(
                part._continues(top_candidate)
                for part in candidates
                if part is not top_candidate
            )
        )
        return (
            top_candidate.main_part()
            if top_candidate.has_landmark or not is_fragment
            else self
        )

    def blocks(self) -> Iterator[Block]:
        """Yield all content blocks in this subtree."""
        yield from self.content
        for part in self.parts:
            yield from part.blocks()

    def _add(self, part: "_Part") -> None:
        is_record = part.parts and part.tag != "section" and self.tag not in PROSE_TAGS
        self.weight += part.weight * (
            min(self.repeats / part.repeats, 1) if is_record else 1
        )
        self.has_landmark |= part.has_landmark
        self.has_headline |= part.has_headline
        self.has_body |= part.has_body
        self.parts.append(part)

    def _continues(self, top_candidate: "_Part") -> bool:
        """Return whether this subtree belongs to the same article as its top-scoring sibling."""
        if top_candidate.is_whole:
            return self.label == top_candidate.label != self.tag
        return (
            self.has_headline
            or self.tag in PROSE_TAGS
            or self.label == top_candidate.label
        )


def main_text(page: Slot, wrapper: Slot | None) -> str:
    """Return a page's main content, one block per line, excluding template text and link lists."""
    host_slot, alignment = (
        (wrapper, align(wrapper, page)) if wrapper else (page, ROOTS_ONLY)
    )
    article = _Part(page, host_slot, alignment, host_slot.n_pages).main_part()
    return "\n".join(block.text for block in sorted(article.blocks()))
