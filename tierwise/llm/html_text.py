"""Extract the main text of web pages using two-pass block classification.

The first pass labels unambiguous blocks by length, link density and stop-word density. The second
gives each unlabelled block the label of its nearest labelled neighbour. The approach follows
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tierwise.llm.corpus import text_or_empty
from tierwise.llm.html_blocks import Block, Page, parse_page

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in into is
    it its not of on or our she so than that the their there they this to was we were what when
    which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im
    ist mit nach nicht noch oder sich sie sind und von war werden wie wir wird zu
    à au aux avec ce cette dans de du elle en est et il ils la le les mais ne nous ou par pas plus
    pour que qui sa se ses son sont sur un une vous
    al como con del el esta este ha las lo los más no o para pero por sin su sus una y ya
    """.split())
_PUNCTUATION = ".,;:!?\"'()«»“”„"

Label = bool | None


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification."""

    max_link_density: float = 0.5
    prose_link_density: float = 0.25
    prose_chars: int = 120
    prose_stop_words: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> Label:
        """Return True for prose, False for a list of links or keywords, and None if ambiguous.

        Inside article markup, a block is not rejected for low stop-word density: it may be a table,
        code, or text in a language with no stop-word list.
        """
        if block.link_density > self.max_link_density:
            return None if block.heading and block.in_article else False
        if (
            len(block.text) < self.prose_chars
            or block.link_density > self.prose_link_density
        ):
            return None
        words = block.text.lower().split()
        stop_word_count = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        )
        if stop_word_count >= self.prose_stop_words * len(words):
            return True
        return None if stop_word_count or block.in_article else False


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Rows are processed independently, without a shuffle, so duplicates and null ids are preserved.
    Null or empty pages produce empty text. Existing ``text`` and ``n_chars`` columns are replaced.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (html.as_py().decode(errors="replace") for html in html_batch)
        return pa.array(
            [extract_page_text(html, thresholds) for html in decoded], pa.string()
        )

    extracted = pages.withColumn("text", extract(text_or_empty("html").cast("binary")))
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return a page's main content blocks in document order, joined by single spaces.

    If the page has article markup, only blocks inside it are considered, unless they are teasers.

    An element classified as boilerplate may wrap the article, such as a form around the whole page.
    A page with no prose is therefore reparsed with the elements around its headline allowlisted. A
    page whose ``h1`` belongs to an article nested in boilerplate is also reparsed, and in that case
    the longer result is returned.
    """
    page = parse_page(html)
    labels = _classify_blocks(page, thresholds)
    text = _assemble_main_text(page, labels, thresholds)
    if page.marks_article or not (page.wrappers or page.buried):
        return text
    tag, wrapper_ids = min(
        page.buried, key=lambda heading: (heading[0], len(heading[1])), default=("", ())
    )

    def extract_with_allowlist(allowed_ids: Collection[int]) -> str:
        reparsed = parse_page(html, allowed_ids)
        return _assemble_main_text(
            reparsed, _classify_blocks(reparsed, thresholds), thresholds
        )

    if True not in labels:
        return extract_with_allowlist(page.wrappers.union(wrapper_ids))
    return (
        max(text, extract_with_allowlist(wrapper_ids), key=len) if tag == "h1" else text
    )


def _classify_blocks(page: Page, thresholds: BlockThresholds) -> list[Label]:
    """Return the first-pass label for each block.

    Article content that starts with a link and has no prose is treated as a teaser, so any prose
    outside it takes precedence.
    """

    def label_blocks(in_article: bool) -> list[Label]:
        return [
            block.in_article == in_article and thresholds.label(block)
            for block in page.blocks
        ]

    labels = label_blocks(page.marks_article)
    lead_block = next((block for block in page.blocks if block.in_article), None)
    if (
        True not in labels
        and lead_block
        and lead_block.link_density > thresholds.max_link_density
    ):
        if True in (non_article_labels := label_blocks(False)):
            return non_article_labels
    return labels


def _assemble_main_text(
    page: Page, labels: Sequence[Label], thresholds: BlockThresholds
) -> str:
    """Join the content blocks. If none is prose, treat the longest non-link block as prose."""
    labels = list(labels)
    if True not in labels:
        lengths = {
            idx: len(block.text)
            for idx, block in enumerate(page.blocks)
            if block.in_article == page.marks_article
            if block.link_density <= thresholds.max_link_density
        }
        if lengths:
            labels[max(lengths, key=lengths.get)] = True
    return " ".join(
        block.text
        for block in compress(page.blocks, _propagate_labels(page.blocks, labels))
    )


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> Iterator[bool]:
    """Fill in each missing label from the previous or next labelled block, whichever is closer.

    Proximity is the number of shared DOM ancestors, and ties resolve to prose. Outside article
    markup, the start and end of the page count as boilerplate just outside the element containing
    the prose. This keeps a short final paragraph but drops a footer line.
    """
    depths = [block.depth for block in blocks]
    prose_idx = [idx for idx, label in enumerate(labels) if label]
    boundary_depth = -1
    if prose_idx and not blocks[prose_idx[0]].in_article:
        boundary_depth = (
            min(
                [
                    blocks[prose_idx[0]].level - 1,
                    *depths[prose_idx[0] + 1 : prose_idx[-1] + 1],
                ]
            )
            - 0.5
        )

    def forward_fill(
        block_labels: Sequence[Label], shared_depths: Sequence[int]
    ) -> Iterator[tuple[float, bool]]:
        proximity, label = boundary_depth, False
        for block_label, depth in zip(block_labels, shared_depths):
            proximity = min(proximity, depth)
            if block_label is not None:
                proximity, label = math.inf, block_label
            yield proximity, label

    prev_neighbours = forward_fill(labels, depths)
    next_neighbours = reversed(list(forward_fill(labels[::-1], [0, *depths[:0:-1]])))
    for block, prev_neighbour, next_neighbour in zip(
        blocks, prev_neighbours, next_neighbours
    ):
        # Also keep a heading if the next labelled block is prose, regardless of proximity.
        yield max(prev_neighbour, next_neighbour)[
            1
        ] or block.heading and next_neighbour[1]
