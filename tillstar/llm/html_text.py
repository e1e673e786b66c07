"""Main text extraction by two-pass, rule-based block classification (Pomikálek, 2011).

The first pass is context-free. Main text is long, with high stop word density and low link density;
boilerplate is the opposite, or is identified by its markup. Short blocks carry too little signal to
classify. In the second pass they inherit the label of their nearest labelled neighbours, since both
main text and boilerplate tend to be contiguous.

These rules alone miss short articles and paragraphs with few stop words. So when the markup
identifies an article, only that article is extracted, in full except for boilerplate and link
lists. Otherwise the article's extent is inferred and also extracted in full, and the two passes
classify the blocks outside it.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.llm.html_blocks import Block, is_comments_heading, split_into_blocks
from tillstar.llm.workers import make_text_udf

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his in is it not of on or she that the
    their they this to was we were which will with you
    au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que qui
    se sont sur un une
    als auch auf das dem den der des die ein eine er es für hat im ist mit nicht sich sie sind und
    von wird zu
    al como con del el esta las lo los más no para pero por su una y""".split()
)

_PUNCTUATION = string.punctuation + "«»“”‘’¿¡"

# The core of an inferred article must contain at least this fraction of the page's text, and have
# no more links before its first paragraph than a typical byline.
_MIN_ARTICLE_SHARE = 0.25
_MAX_LEADING_LINKS = 2
_MAX_TITLE_CANDIDATES = 3


class _Neighbour(NamedTuple):
    """A labelled block. `kinship` is the number of ancestors it shares with the current block."""

    kinship: int
    is_good: bool


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text of a page. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS

    def __call__(self, html: str) -> str:
        blocks = split_into_blocks(html)
        main_texts = (
            block.text for block, keep in zip(blocks, self.classify(blocks)) if keep
        )
        return "\n\n".join(main_texts)

    def classify(self, blocks: Sequence[Block]) -> list[bool]:
        """Return a flag for each block indicating whether it is main text."""
        article, excluded = self._marked_article(blocks), set()
        if article:
            excluded = set(range(len(blocks))) - article
        elif core := self._article_core(blocks):
            # An inferred article only includes blocks. Excluding others requires separate evidence.
            teasers = {i for i, block in enumerate(blocks) if block.in_article}
            excluded = {
                *teasers,
                *self._preamble(blocks, core),
                *self._comments(blocks, core),
            }
            excluded.difference_update(core)
            article = self._widened(blocks, core, excluded)
        blocks = [
            (
                block
                if block.in_article == (i in article)
                else replace(block, in_article=i in article)
            )
            for i, block in enumerate(blocks)
        ]
        labels = [
            BAD if i in excluded else self.judge_alone(b) for i, b in enumerate(blocks)
        ]
        indices = article or range(len(blocks))
        if all(labels[i] != GOOD for i in indices):
            # Fall back for pages of short paragraphs: label the best candidate GOOD so that the
            # label can propagate to its neighbours.
            candidates = [
                (labels[i] == NEAR_GOOD, len(blocks[i].text), -i)
                for i in indices
                if labels[i] == NEAR_GOOD
                or (labels[i] == SHORT and blocks[i].in_article)
            ]
            if candidates:
                labels[-max(candidates)[-1]] = GOOD
        return list(_propagate_labels(blocks, labels))

    def judge_alone(self, block: Block) -> str:
        """Return the context-free label for a block.

        Inside an article, low stop word density gives NEAR_GOOD instead of BAD.
        """
        if not self._may_be_text(block):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        density = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return GOOD
        return (
            NEAR_GOOD if density >= self.low_stop_density or block.in_article else BAD
        )

    def _may_be_text(self, block: Block) -> bool:
        if block.in_furniture:
            return False
        if block.in_article:
            return block.link_density <= self.max_link_density_in_article
        return block.link_density <= self.max_link_density and "©" not in block.text

    def _marked_article(self, blocks: Sequence[Block]) -> set[int]:
        """Return the indices of blocks marked up as an article, excluding teasers for others."""
        indices = [i for i, block in enumerate(blocks) if block.in_article]
        headings = [
            b for b in blocks if b.heading and b.article_no and not b.in_furniture
        ]
        if titled_ids := {b.article_no for b in headings if b.heading == 1}:
            indices = [i for i in indices if blocks[i].article_no in titled_ids]
        elif (
            len(
                teaser_ids := {
                    b.article_no for b in headings if not self._may_be_text(b)
                }
            )
            > 1
        ):
            indices = [i for i in indices if blocks[i].article_no not in teaser_ids]
        return (
            set(indices)
            if any(self._may_be_text(blocks[i]) for i in indices)
            else set()
        )

    def _article_core(self, blocks: Sequence[Block]) -> range:
        """Return the block range of the smallest element with a seed block and enough text.

        Titles are tried as seeds first, then the longest block.
        """
        eligible = list(map(self._may_be_text, blocks))
        lengths = [
            len(b.text) * (ok and not b.heading) for b, ok in zip(blocks, eligible)
        ]
        titles = sorted(
            (block.heading, i)
            for i, block in enumerate(blocks)
            if block.heading and eligible[i]
        )
        seeds = [(i, _MIN_ARTICLE_SHARE) for _, i in titles[:_MAX_TITLE_CANDIDATES]]
        if max(lengths, default=0) >= self.long_length:
            seeds.append((lengths.index(max(lengths)), 2 * _MIN_ARTICLE_SHARE))
        for seed, min_share in seeds:
            min_chars = max(1, min_share * sum(lengths))
            candidates = (
                span
                for span in _ancestor_ranges(blocks, seed)
                if sum(lengths[span.start : span.stop]) >= min_chars
            )
            core = next(candidates, range(0))
            leading_indices = takewhile(lambda i: lengths[i] < self.short_length, core)
            has_menu = (
                sum(not eligible[i] for i in leading_indices) > _MAX_LEADING_LINKS
            )
            if 0 < len(core) < len(blocks) and not has_menu:
                return core
        return range(0)

    def _widened(
        self, blocks: Sequence[Block], core: range, excluded: set[int]
    ) -> range:
        """Expand the core to cover all surrounding text sections and the blocks between them."""
        spans = [core]
        for section in _sibling_ranges(blocks, core):
            if self._is_text_section([blocks[i] for i in section if i not in excluded]):
                spans.append(section)
        return range(
            min(span.start for span in spans), max(span.stop for span in spans)
        )

    def _is_text_section(self, section: Sequence[Block]) -> bool:
        """Check for low overall link density and either long text or a heading followed by text."""
        content = [block for block in section if not block.in_furniture]
        link_chars = sum(len(block.text) * block.link_density for block in content)
        if link_chars > self.max_link_density * sum(
            len(block.text) for block in content
        ):
            return False
        text_chars = sum(
            len(b.text) for b in content if self._may_be_text(b) and not b.heading
        )
        has_heading = (
            text_chars > 0
            and content[0].heading > 1
            and all(map(self._may_be_text, content[:2]))
        )
        return has_heading or text_chars >= self.long_length

    def _preamble(self, blocks: Sequence[Block], core: range) -> list[int]:
        """Return the indices of leading blocks that are short or precede a menu.

        Applies only if the core has an h1, and only to blocks before both the core and the first
        content heading.
        """
        if all(blocks[i].heading != 1 for i in core):
            return []
        preceding = blocks[: core.start]
        is_link = [
            block.link_density > self.max_link_density_in_article for block in preceding
        ]
        menu_index = max(
            (i for i, pair in enumerate(pairwise(is_link)) if all(pair)), default=0
        )
        before_heading = enumerate(
            takewhile(
                lambda block: not (block.heading and self._may_be_text(block)),
                preceding,
            )
        )
        return [
            i
            for i, b in before_heading
            if i < menu_index or len(b.text) < self.short_length
        ]

    def _comments(self, blocks: Sequence[Block], core: range) -> Iterator[int]:
        """Yield block indices from the first reader comment to the end of the comments section.

        The section ends at the next heading that ranks at least as high as the comments heading.
        """
        heading_level, in_comments = 0, False
        for i, block in enumerate(blocks[core.start :], core.start):
            if is_comments_heading(block.heading, block.text):
                heading_level = block.heading
            elif block.in_furniture:
                in_comments |= (
                    heading_level > 0 and len(block.text) >= self.short_length
                )
            elif not in_comments or 0 < block.heading <= heading_level:
                heading_level, in_comments = 0, False
            if in_comments:
                yield i


def extract_main_text(
    pages_df: DataFrame,
    extractor: MainTextExtractor = MainTextExtractor(),
    html_column: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's main text blocks, in order and separated by blank lines.

    The text is empty if the page is null, empty or entirely boilerplate. Pages are processed
    independently, without truncation or deduplication. An existing `text` column is overwritten,
    and empty input produces empty output.
    """
    return pages_df.withColumn(
        "text", make_text_udf(pages_df.sparkSession, extractor, "string")(html_column)
    )


def _ancestor_ranges(blocks: Sequence[Block], index: int) -> Iterator[range]:
    """Yield the block range of each multi-block ancestor of `blocks[index]`, innermost first."""
    # Shared ancestor count at each boundary between blocks, with sentinels at both ends.
    depths = [-1, *(block.kinship for block in blocks[1:]), -1]
    first = index
    last = index
    while (depth := max(depths[first], depths[last + 1])) >= 0:
        while depths[first] >= depth:
            first -= 1
        while depths[last + 1] >= depth:
            last += 1
        yield range(first, last + 1)


def _sibling_ranges(blocks: Sequence[Block], core: range) -> Iterator[range]:
    """Yield the block range of each sibling of the `core` element and of its ancestors."""
    inner = core
    for outer in _ancestor_ranges(blocks, core.start):
        if len(outer) > len(inner):
            depth = min(blocks[i].kinship for i in outer[1:])
            starts = [i for i in outer[1:] if blocks[i].kinship == depth]
            bounds = pairwise([outer.start, *starts, outer.stop])
            yield from (
                range(start, stop) for start, stop in bounds if start not in inner
            )
            inner = outer


def _propagate_labels(blocks: Sequence[Block], labels: Sequence[str]) -> Iterator[bool]:
    """Yield whether each block is main text, resolving undecided blocks from their neighbours.

    The neighbour with more shared ancestors takes precedence, and ties go to the GOOD one.
    Boilerplate embedded in an article, such as an ad, does not count as a neighbour.
    """
    seed_labels = [
        label if label == GOOD or (label == BAD and not block.in_article) else None
        for block, label in zip(blocks, labels)
    ]
    shared_depths = [block.kinship for block in blocks]
    left_neighbours = _nearest_labelled_neighbours(seed_labels, shared_depths)
    right_neighbours = _nearest_labelled_neighbours(
        reversed(seed_labels), [0, *reversed(shared_depths)]
    )[::-1]
    for block, label, left, right in zip(
        blocks, labels, left_neighbours, right_neighbours
    ):
        if label in (GOOD, BAD):
            yield label == GOOD
        elif block.in_article or (block.heading and right.kinship >= left.kinship - 1):
            yield right.is_good or (left.is_good and block.in_article)
        else:
            yield max(left, right).is_good


def _nearest_labelled_neighbours(
    labels: Iterable[str | None], shared_depths: Iterable[int]
) -> list[_Neighbour]:
    """Return each block's nearest preceding labelled block. The page boundary counts as BAD."""
    neighbours, nearest = [], _Neighbour(0, False)
    for label, shared_depth in zip(labels, shared_depths):
        nearest = _Neighbour(min(nearest.kinship, shared_depth), nearest.is_good)
        neighbours.append(nearest)
        if label:
            nearest = _Neighbour(1 << 30, label == GOOD)
    return neighbours
