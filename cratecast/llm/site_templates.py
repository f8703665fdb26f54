"""Main text extraction for web pages, based on removing content that recurs across a site's pages.

The first pass hashes every element's subtree and counts, per host, the pages that contain it. The second pass
removes the recurring subtrees and any boilerplate identified from the markup, then extracts the article from what
remains. Only hashes are shuffled to compute the counts.
"""

from collections import Counter
from collections.abc import Iterable, Set
from dataclasses import dataclass
from itertools import accumulate, compress
from operator import gt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from cratecast.llm.batches import MEGABYTE, Batches, split_batches
from cratecast.llm.corpus import text_or_empty, repartition_if_small
from cratecast.llm.html_tree import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    PLAIN,
    Element,
    Page,
    parse_page,
)
from cratecast.operators.joins import lookup_join
from cratecast.sources.scratch import materialize

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
PROSE_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
# An element with multiple links is a menu if more than this fraction of its text is link text.
MENU_LINK_DENSITY = 0.7
# Weight given to recurring text when locating the article on a page without semantic markup.
RECURRING_WEIGHT = 0.05


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number (`pages`) and fraction (`share`) of a host's pages on which a subtree must appear to recur."""

    pages: int
    share: float


# Outside the article a low threshold is enough, and it also catches rotating adverts and menus. An article's own
# paragraphs may be quoted on other pages, so they are removed only if they appear on most of the site.
AROUND_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01)
WITHIN_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.6)


def extract_main_text(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_ARTICLE_THRESHOLD,
    within: RecurrenceThreshold = WITHIN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return the article `text` and the `template_chars` removed as recurring for each (`page_id`, `url`, `html`) row.

    Character references are decoded, and blocks and words are separated by single spaces. HTML that is null, empty
    or has no text gives an empty string. Pages without a host are processed using only their markup. Duplicate rows
    are preserved, pages are never truncated by length or depth, other columns are ignored, and empty input gives
    empty output.
    """
    host = lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)).alias("host")
    with_host_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html"),
        host,
    )
    templates_df = materialize(
        detect_site_templates(with_host_df.filter(col("host") != ""), around, within)
    )
    with_templates_df = lookup_join(
        repartition_if_small(with_host_df), templates_df, ["host"]
    )
    return with_templates_df.mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, template_chars long",
    )


def detect_site_templates(
    pages: DataFrame, around: RecurrenceThreshold, within: RecurrenceThreshold
) -> DataFrame:
    """Return the hashes of the `recurring` subtrees for each `host`, and the subset that is `site_wide`.

    Pages are deduplicated by article, so that a copied article is not mistaken for a template. A host's list is at
    most 1 / `around.share` times as long as the subtree list of its average page.
    """
    pages = repartition_if_small(pages.select("host", "html"))
    hashes_df = pages.mapInArrow(
        _hash_subtrees, "host string, article long, subtrees array<long>"
    )
    # Append a null sentinel to every page, so that its count is the host's page count.
    subtree = explode(array_append("subtrees", lit(None).cast("long"))).alias("subtree")
    counts_df = (
        hashes_df.select("host", "article", subtree)
        .distinct()
        .groupBy("host", "subtree")
        .count()
    )
    counts_df = materialize(counts_df.filter(col("count") >= around.pages))
    host_sizes_df = counts_df.filter(isnull("subtree")).select(
        "host", col("count").alias("size")
    )
    is_site_wide = (col("count") >= within.pages) & (
        col("count") >= within.share * col("size")
    )
    return (
        lookup_join(counts_df, host_sizes_df, ["host"])
        .filter(col("count") >= around.share * col("size"))
        .groupBy("host")
        .agg(
            collect_list("subtree").alias("recurring"),
            collect_list(when(is_site_wide, col("subtree"))).alias("site_wide"),
        )
    )


def extract_page_text(
    page: Page, recurring: Set[int] = frozenset(), site_wide: Set[int] = frozenset()
) -> tuple[str, int]:
    """Return a page's article text and the number of characters removed with recurring subtrees."""
    if not page.blocks:
        return "", 0
    template_elements = [
        element for element in page.elements if element.digest in site_wide
    ]
    recurring_elements = [
        element for element in page.elements if element.digest in recurring
    ]
    boilerplate = _find_boilerplate(page)
    body, region = _locate_article(
        page,
        _block_coverage_mask(page, template_elements + boilerplate),
        _block_coverage_mask(page, recurring_elements),
    )

    body_mask = _block_coverage_mask(page, body)
    body_block_sums = _prefix_sums(body_mask)
    recurring_divs = []
    for element in recurring_elements:
        if body_block_sums[element.end] == body_block_sums[element.first]:
            template_elements.append(element)
        elif element.tag == "div":
            recurring_divs.append(element)
    if recurring_divs:
        count_chars = _BlockPrefixSums(map(len, page.blocks))
        count_headlines = _BlockPrefixSums([owner.tag == "h1" for owner in page.owners])
        body_chars = sum(map(len, compress(page.blocks, body_mask)))
        non_recurring_markup = {
            (element.tag, element.attributes)
            for element in page.elements
            if element.digest not in recurring
        }
        candidate_divs = (
            div
            for div in recurring_divs
            if not count_headlines(div) and 2 * count_chars(div) < body_chars
        )
        template_elements += [
            div
            for div in candidate_divs
            if (div.tag, div.attributes) not in non_recurring_markup
        ]

    text = _select_block_text(page, region, template_elements + boilerplate)
    return text, sum(
        map(len, compress(page.blocks, _block_coverage_mask(page, template_elements)))
    )


def _block_coverage_mask(page: Page, elements: Iterable[Element]) -> bytearray:
    """Return a mask with 1 for each block inside any of the elements. Nested elements never write a block twice."""
    mask, max_end = bytearray(len(page.blocks)), 0
    for first, end in sorted([(element.first, element.end) for element in elements]):
        if end > max_end:
            start = first if first > max_end else max_end
            mask[start:end], max_end = b"\1" * (end - start), end
    return mask


def _select_block_text(
    page: Page, included: Iterable[Element], excluded: Iterable[Element]
) -> str:
    """Join the text blocks that are inside an included element and outside all excluded elements."""
    return " ".join(
        compress(
            page.blocks,
            map(
                gt,
                _block_coverage_mask(page, included),
                _block_coverage_mask(page, excluded),
            ),
        )
    )


def _prefix_sums(values: Iterable[float]) -> list[float]:
    """Return the prefix sums of per-block values, starting with 0 and ending with the total."""
    return list(accumulate(values, initial=0))


class _BlockPrefixSums:
    """Prefix sums of per-block values. Call with an element to get the sum over its blocks."""

    def __init__(self, values: Iterable[float]) -> None:
        self._before = _prefix_sums(values)
        self.all = self._before[-1]

    def __call__(self, element: Element) -> float:
        return self._before[element.end] - self._before[element.first]


def _find_boilerplate(page: Page) -> list[Element]:
    """Find boilerplate elements by markup or link density, except those that wrap the headline and most prose."""
    candidates = [
        element
        for element in page.elements
        if element.kind != PLAIN or element.links > 1
    ]
    char_sums = _prefix_sums(map(len, page.blocks))
    link_char_sums = _prefix_sums(page.link_chars)
    headline_sums = _prefix_sums([owner.tag == "h1" for owner in page.owners])
    article_sums = _prefix_sums(
        _block_coverage_mask(
            page, [element for element in candidates if element.kind == ARTICLE]
        )
    )
    main_sums = _prefix_sums(
        _block_coverage_mask(
            page, [element for element in candidates if element.kind == MAIN]
        )
    )

    boilerplate: list[Element] = []
    boilerplate_containers = {None}
    for element in candidates:
        first = element.first
        end = element.end
        kind = element.kind
        n_chars = char_sums[end] - char_sums[first]
        n_link_chars = link_char_sums[end] - link_char_sums[first]
        is_outside_article = article_sums[end] == article_sums[first]
        if kind == FURNITURE or (
            kind == HEADER and is_outside_article and main_sums[end] == main_sums[first]
        ):
            is_boilerplate = (
                headline_sums[end] == headline_sums[first]
                or 2 * (n_chars - n_link_chars) <= char_sums[-1] - link_char_sums[-1]
            )
        else:
            is_menu = (
                element.links > 1
                and element.tag not in PROSE_TAGS
                and n_link_chars > MENU_LINK_DENSITY * n_chars
            )
            # Links inside already detected boilerplate must not cause its ancestors to be classified as menus.
            is_boilerplate = (
                is_menu
                and is_outside_article
                and (kind == HEADER or element not in boilerplate_containers)
            )
        if is_boilerplate:
            boilerplate.append(node := element)
            while node not in boilerplate_containers:
                boilerplate_containers.add(node)
                node = node.parent
    return boilerplate


def _locate_article(
    page: Page, excluded_mask: bytearray, recurring_mask: bytearray
) -> tuple[list[Element], list[Element]]:
    """Return the article's body (elements certain to belong to it) and its region (elements that bound it).

    Without `<article>` or `<main>`, the body is the element that directly contains the most prose, and the region is
    its closest ancestor that contains the headline and at least half of the page's prose.
    """
    weights = [
        (len(text) - n_link_chars + 1)
        * (0 if is_excluded else RECURRING_WEIGHT if is_recurring else 1)
        for text, n_link_chars, is_excluded, is_recurring in zip(
            page.blocks, page.link_chars, excluded_mask, recurring_mask, strict=True
        )
    ]
    weight = _BlockPrefixSums(weights)
    headlines = [
        element for element in page.elements if element.tag == "h1" and weight(element)
    ]
    count_headlines = _BlockPrefixSums(_block_coverage_mask(page, headlines))
    articles = [
        element
        for element in page.elements
        if element.kind == ARTICLE and weight(element)
    ]
    mains = [
        element for element in page.elements if element.kind == MAIN and weight(element)
    ]
    # Teasers are also marked up as articles, but contain neither the headline nor much of the prose.
    substantial_articles = (
        articles if 4 * sum(map(weight, articles)) >= weight.all else []
    )
    if semantic_elements := list(filter(count_headlines, articles)) or (
        mains if any(map(count_headlines, mains)) else substantial_articles or mains
    ):
        return semantic_elements, semantic_elements

    prose_weights: Counter[Element] = Counter()
    for owner, block_weight in zip(page.owners, weights, strict=True):
        prose_weights[
            owner.parent if owner.tag in PROSE_TAGS else owner
        ] += block_weight
    region = body = max(prose_weights, key=prose_weights.get)
    headline = [element for element in headlines if element.first < body.end][-1:]
    while 2 * weight(region) < weight.all or any(
        element.first < region.first for element in headline
    ):
        region = region.parent
    return [body, *headline], [region]


def _article_hash(page: Page) -> int:
    """Hash all candidate article text, to deduplicate pages before the site's template is known."""
    semantic_elements = [
        element for element in page.elements if element.kind in (ARTICLE, MAIN)
    ]
    return (
        xxh3_64_intdigest(
            _select_block_text(
                page, semantic_elements or page.elements, _find_boilerplate(page)
            ).encode()
        )
        >> 1
    )


def _hash_subtrees(batches: Batches) -> Batches:
    for chunk in split_batches(batches, MEGABYTE, "html"):
        article_hashes, subtree_hashes = [], []
        for page in map(parse_page, chunk["html"].to_pylist()):
            subtree_hashes.append(list({element.digest for element in page.elements}))
            article_hashes.append(_article_hash(page))
        yield pa.record_batch(
            {
                "host": chunk["host"],
                "article": article_hashes,
                "subtrees": pa.array(subtree_hashes, pa.list_(pa.int64())),
            }
        )


def _extract_text_batches(batches: Batches) -> Batches:
    for chunk in split_batches(batches, 4 * MEGABYTE, "html"):
        hosts = chunk["host"].to_pylist()
        templates_by_host = {
            host: [
                set(chunk[name][row].as_py() or ())
                for name in ("recurring", "site_wide")
            ]
            for host, row in {host: row for row, host in enumerate(hosts)}.items()
        }
        pages = zip(hosts, map(parse_page, chunk["html"].to_pylist()), strict=True)
        texts, template_chars = zip(
            *(
                extract_page_text(page, *templates_by_host[host])
                for host, page in pages
            ),
            strict=True,
        )
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": texts,
                "template_chars": template_chars,
            }
        )
