"""Extract context features (cues) of a page's amounts and words for the price locator."""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

from pyspark import cloudpickle

from pricetide.functions.markup import Element, Page, decode_entities

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUE_SEPARATOR = "\n"

# Prefix for cues derived from IDs and class names, which a redesign is likely to change.
SELECTOR_CUE_PREFIX = "named"

# Inline formatting tags that an amount may span.
_STYLING_TAGS = frozenset({"b", "em", "i", "small", "strong", "sub", "sup", "u"})
# Tags containing the product name, which carries no layout information.
_TITLE_TAGS = frozenset({"h1", "title"})
_BLOCK_BOUNDARY = "\0"
_AMOUNT_PATTERN = re.compile(r"\$\s*([0-9.,]+)")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def read_cues(page: Page) -> tuple[list[tuple[str, str, str]], list[str]]:
    """Return `(token, place, cues)` per amount in page order, and the words with their tag paths."""
    parser = _BlockTextParser(page)
    words = {
        f"{_tag_path(ancestors)} {word[0].lower()}"
        for word, ancestors in parser.find(_WORD_PATTERN)
    }
    return _find_amounts(parser), sorted(words)


class _BlockTextParser:
    """Page text with a boundary marker at the start and end of each non-styling element."""

    def __init__(self, page: Page):
        self.blocks = [
            element
            for element in page.outline.elements
            if element.name not in _STYLING_TAGS
        ]
        texts = [decode_entities(text) for text in page.texts]
        for block in self.blocks:
            if block.name in _TITLE_TAGS and block.end > block.start:
                texts[block.start + 1] = ""
        for block in self.blocks:
            texts[block.start] += _BLOCK_BOUNDARY
            texts[block.end] += _BLOCK_BOUNDARY
        self.content = "".join(texts)
        self.text_ends = list(accumulate(map(len, texts)))

    def find(self, pattern: re.Pattern) -> Iterator[tuple[re.Match, list[Element]]]:
        """Yield each match with its ancestor blocks, outermost first."""
        ancestors: list[Element] = []
        remaining_blocks, position = self.blocks[::-1], None
        for match in pattern.finditer(self.content):
            if position != (position := bisect_right(self.text_ends, match.start())):
                while remaining_blocks and remaining_blocks[-1].start < position:
                    ancestors.append(remaining_blocks.pop())
                ancestors = [block for block in ancestors if block.end >= position]
            yield match, ancestors


def _find_amounts(parser: _BlockTextParser) -> list[tuple[str, str, str]]:
    amounts = []
    path_counts: Counter[str] = Counter()
    surrounding_texts = pairwise(_AMOUNT_PATTERN.split(parser.content)[::2])
    for (amount, ancestors), (before, after) in zip(
        parser.find(_AMOUNT_PATTERN), surrounding_texts, strict=True
    ):
        path = _tag_path(ancestors)
        path_counts[path] += 1
        label = _label(before, after)
        cues = [
            f"path {path}",
            f"path {path} at depth {len(ancestors)} no {min(path_counts[path], 4)}",
            f"path {path} labelled {' '.join(label)}",
            *(f"word {word}" for word in label or [""]),
            *_element_cues(ancestors),
        ]
        location = path + "".join(sorted(ancestors[-1].selectors)) if ancestors else ""
        amounts.append((amount[1], location, CUE_SEPARATOR.join(cues)))
    return amounts


def _label(before: str, after: str) -> list[str]:
    """Return the words in an amount's block, falling back to the immediately preceding block."""
    *preceding_texts, block_prefix = before.lower().split(_BLOCK_BOUNDARY)
    words = _WORD_PATTERN.findall(
        f"{block_prefix} {after.partition(_BLOCK_BOUNDARY)[0].lower()}"
    )
    return words or _WORD_PATTERN.findall(" ".join(preceding_texts[-2:]))


def _tag_path(ancestors: list[Element]) -> str:
    return ">".join(block.name for block in ancestors[-3:])


def _element_cues(ancestors: list[Element]) -> list[str]:
    if not ancestors:
        return []
    *outer_blocks, parent = ancestors
    return [
        f"tag {parent.name}",
        *(
            f"{SELECTOR_CUE_PREFIX} {parent.name}{selector}"
            for selector in sorted(parent.selectors)
        ),
        *(
            f"{SELECTOR_CUE_PREFIX} in {selector}"
            for block in outer_blocks
            for selector in sorted(block.selectors)
        ),
    ]
