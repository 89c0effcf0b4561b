"""Extract articles from web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

A token is an element's role or a text block in that role. Tokens generated by the same template fragment occur
equally often on every page, so tokens with the same occurrence vector across a host's pages form an equivalence
class. The template consists of large, frequent, nested classes. Its variable regions are called slots, and the
slot containing the most prose is the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Set
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.llm.markup import Block, Element, Page, parse_page
from pricewright.llm.rows import pack_row, unpack_row
from pricewright.llm.urls import host_of
from pricewright.llm.words import text_or_empty
from pricewright.operators.lookup import join_lookup
from pricewright.runtime import checkpoint, checkpoint_with_size

_WHOLE_PAGE = 0
_OCCURRENCE_COLUMNS = (
    "token",
    "parent",
    "is_element",
    "slot",
    "count",
    "prose",
    "page",
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "texts": pa.list_(pa.int64()),
        "slots": pa.list_(pa.int64()),
        "fills": pa.list_(pa.float64()),
    }
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre tbody thead tr ul".split()
)
# A link-heavy container is treated as a menu unless it has at least this many non-link characters.
_MENU_PROSE = 60
# Static text up to this length, such as "Advertisement", is treated as a label for the content after it.
_LABEL_CHARS = 40
# Score multiplier for a headline or an article-like tag or name; equivalent to doubling both page and host prose.
_MARKUP_HINT_WEIGHT = 4


class Template(NamedTuple):
    """A host's static text tokens and the mean prose length of each template element."""

    texts: Set[int] = frozenset()
    fills: Mapping[int, float] = {}


def extract_articles(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.1,
    after_headline: str = " ",
) -> DataFrame:
    """Add each page's article as `text`, and a `has_template` flag for its host.

    Decodes character references, collapses whitespace and joins the blocks, including the headline, with a space.
    Excludes static template text, the containers it labels, menus, and elements whose tag or name marks them as
    adverts, forms, comments or other boilerplate. A token class must occur on at least `min_pages` pages and
    `min_share` of its host's pages. Without a template, extraction uses only the page's own prose.
    Pass a newline as `after_headline` to separate each headline from the text below it.

    Null or empty HTML yields an empty string, malformed markup is parsed on a best-effort basis, and a page without
    a host has no template. Duplicate rows get the same text. Pages are scanned twice, and only token counts are
    aggregated.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share of pages must be above 0 and at most 1")
    rows = pack_row(pages, host=host_of("url"))
    html = text_or_empty("row.html")
    templates = infer_templates(
        rows.where("host != ''").select("host", html.alias("html")),
        min_pages,
        min_share,
    )
    rows = join_lookup(rows, checkpoint_with_size(templates), ["host"])
    text = F.replace(
        _extract_article_batch(html, "texts", "slots", "fills"),
        F.lit("\n"),
        F.lit(after_headline),
    )
    return unpack_row(rows, text=text, has_template="slots IS NOT NULL")


def article_without_template(html: Column | str) -> Column:
    """Extract an article using only the page's own prose, with a newline after each headline."""
    return _extract_article_batch(
        text_or_empty(html), *[F.lit(None).cast("array<bigint>")] * 3
    )


def infer_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return one row per `host` with a template: its static `texts`, its `slots` and their mean prose (`fills`).

    Occurrence vectors are encoded as a sum of (page, count) hashes, so they aggregate like any other sum. Only a
    host's frequent tokens are collected into one task; there are at most (mean tokens per page) / `min_share`.
    """
    schema = (
        f"host string, {', '.join(f'{name} bigint' for name in _OCCURRENCE_COLUMNS)}"
    )
    occurrences = pages.withColumn("page", F.xxhash64("html")).mapInArrow(
        _token_occurrences, schema
    )
    tokens = occurrences.groupBy("host", "token", "parent", "is_element").agg(
        F.expr("count(1) AS support"),
        F.expr("sum(prose) AS prose"),
        F.expr("max_by(slot, page) AS slot"),
        F.expr("xxhash64(count(1), sum(xxhash64(page, count) >> 36)) AS vector"),
    )
    tokens = checkpoint(tokens.where(F.col("support") >= min_pages))
    page_counts = checkpoint_with_size(
        tokens.where(F.col("token") == _WHOLE_PAGE).selectExpr(
            "host", "support AS n_pages"
        )
    )
    frequent_tokens = join_lookup(tokens, page_counts, ["host"]).where(
        F.col("support") >= min_share * F.col("n_pages")
    )
    return frequent_tokens.groupBy("host").applyInArrow(
        _build_host_template, from_arrow_schema(_TEMPLATE_SCHEMA)
    )


def _token_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and token with its count, parent element, slot and prose length."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            occurrences, row_indices = [], []
            for i in range(start, min(start + 256, batch.num_rows)):
                tokens, page_hash = (
                    _page_tokens(parse_page(batch["html"][i].as_py())),
                    batch["page"][i].as_py(),
                )
                occurrences += [(*token, page_hash) for token in tokens]
                row_indices += [i] * len(tokens)
            yield pa.record_batch(
                [batch["host"].take(row_indices), *np.array(occurrences, np.int64).T],
                ["host", *_OCCURRENCE_COLUMNS],
            )


def _page_tokens(page: Page) -> list[tuple[int, ...]]:
    counts = Counter(element.role for element in page.elements)
    prose = Counter()
    locations = {
        element.role: ((element.parent or element).role, True, element.role)
        for element in page.elements
    }
    slots = _assign_slots(page)
    for block in page.blocks:
        slot = slots[block.element].role
        locations[block.token] = block.element.role, False, slot
        counts[block.token] += 1
        prose[block.token] += block.prose
        prose[slot] += block.prose
    return [
        (token, *locations[token], count, prose[token])
        for token, count in counts.items()
    ]


def _build_host_template(tokens: pa.Table) -> pa.Table:
    """Build a host's template from its frequent tokens, nesting equivalence classes depth-first from the page root.

    An element activates its class if the class contains other tokens. Text belongs to the template only inside an
    element of the same class; elsewhere it is just a frequent paragraph or its vector matches by chance.
    """
    class_sizes = Counter(tokens["vector"].to_pylist())
    children_by_parent = defaultdict(list)
    for token in tokens.to_pylist():
        children_by_parent[
            None if token["token"] == _WHOLE_PAGE else token["parent"]
        ].append(token)

    texts, slots, static_prose = [], [], Counter()
    stack = [(token, False) for token in children_by_parent[None]]
    active_classes = Counter()
    while stack:
        element, is_exit = stack.pop()
        if is_exit:
            active_classes[element["vector"]] -= 1
            continue
        if class_sizes[element["vector"]] > 1:
            active_classes[element["vector"]] += 1
            stack.append((element, True))
            slots.append(element)
        for token in children_by_parent[element["token"]]:
            if token["is_element"]:
                stack.append((token, False))
            elif active_classes[token["vector"]]:
                texts.append(token["token"])
                static_prose[token["slot"]] += token["prose"]
    mean_prose = {
        slot["token"]: max(slot["prose"] - static_prose[slot["token"]], 0)
        / slot["support"]
        for slot in slots
    }
    return pa.table(
        [
            [tokens["host"][0].as_py()],
            [texts],
            [list(mean_prose)],
            [list(mean_prose.values())],
        ],
        schema=_TEMPLATE_SCHEMA,
    )


@F.arrow_udf(StringType())
def _extract_article_batch(
    sources: pa.Array, texts: pa.Array, slots: pa.Array, fills: pa.Array
) -> pa.Array:
    articles = []
    for html, *template_fields in zip(sources, texts, slots, fills):
        static_tokens, roles, means = (
            field.values.to_numpy().tolist() if field.is_valid else []
            for field in template_fields
        )
        articles.append(
            article_text(
                parse_page(html.as_py()),
                Template(set(static_tokens), dict(zip(roles, means))),
                "\n",
            )
        )
    return pa.array(articles, pa.string())


def article_text(
    page: Page, template: Template = Template(), after_headline: str = " "
) -> str:
    """Return the text of the page's main slot, excluding static template text and boilerplate."""
    boilerplate = _find_boilerplate(page)
    main_slot = _find_main_slot(
        [block for block in page.blocks if block.element not in boilerplate],
        _assign_slots(page),
        template,
    )
    if main_slot is None:
        return ""
    blocks = {
        i: page.blocks[i]
        for i in range(*_article_block_range(main_slot, page))
        if page.blocks[i].element not in boilerplate
    }
    static_indices = {i for i, block in blocks.items() if block.token in template.texts}
    headline_indices = {
        i for i, block in blocks.items() if block.element.tag == "h1"
    } - static_indices
    # If a host's pages are duplicates or near-duplicates, the article itself looks static and must be kept.
    if not headline_indices and 2 * sum(blocks[i].prose for i in static_indices) >= sum(
        block.prose for block in blocks.values()
    ):
        static_indices.clear()
    container_ranges = (
        _labelled_container_range(page.blocks[i], i, main_slot) for i in static_indices
    )
    excluded_indices = static_indices.union(
        *filter(headline_indices.isdisjoint, container_ranges)
    )
    content_blocks = (block for i, block in blocks.items() if i not in excluded_indices)
    parts = [
        part
        for block in content_blocks
        for part in (block.text, after_headline if block.element.tag == "h1" else " ")
    ]
    return "".join(parts[:-1])


def _find_main_slot(
    blocks: list[Block], slots: Mapping[Element, Element], template: Template
) -> Element | None:
    """Return the slot maximising page-level times host-level variable prose, or None if the page has no article."""
    variable_prose = Counter()
    static_prose = Counter()
    for block in blocks:
        (static_prose if block.token in template.texts else variable_prose)[
            slots[block.element]
        ] += block.prose
    headline_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }

    def count_markup_hints(slot: Element) -> int:
        has_article_hint = slot.hints_article or (slot.parent or slot).hints_article
        return (
            slot.in_article
            + has_article_hint
            + (2 if slot in headline_parents else slot.parent in headline_parents)
        )

    def score_slot(slot: Element) -> float:
        tie_breaker = 1 + static_prose[slot] / 100
        host_prose = template.fills.get(slot.role, variable_prose[slot])
        return (
            (variable_prose[slot] + tie_breaker)
            * (host_prose + tie_breaker)
            * _MARKUP_HINT_WEIGHT ** count_markup_hints(slot)
        )

    max_host_prose = max(template.fills.values(), default=0)
    static_candidates = [
        slot
        for slot in static_prose
        if slot in headline_parents
        or slot.tag == "article"
        or static_prose[slot] > max_host_prose
    ]
    return max([*variable_prose, *static_candidates], key=score_slot, default=None)


def _labelled_container_range(
    label: Block, label_index: int, main_slot: Element
) -> range:
    """Return the block range of the container that starts with a short static label.

    Excludes containers that enclose the main slot or are siblings with the same `Element.label`.
    """
    block_range = range(0)
    for container in (
        chain([label.element], _ancestors(label.element))
        if len(label.text) <= _LABEL_CHARS
        else ()
    ):
        contains_main_slot = (
            container.first <= main_slot.first and main_slot.end <= container.end
        )
        if (
            container.first != label_index
            or contains_main_slot
            or (container.parent, container.label)
            == (main_slot.parent, main_slot.label)
        ):
            break
        block_range = (
            range(label_index, container.end)
            if container.tag in ("div", "section")
            else block_range
        )
    return block_range


def _assign_slots(page: Page) -> dict[Element, Element]:
    """Map each element to its slot: the nearest container that is not just a paragraph or a paragraph wrapper."""
    slots: dict[Element, Element] = {}
    for element in page.elements:
        is_container = element.tag not in _PARAGRAPH_TAGS and (
            element.hints_article or element.end - element.first > 1
        )
        is_slot = is_container or element.is_furniture or not element.parent
        slots[element] = element if is_slot else slots[element.parent]
    return slots


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements flagged as boilerplate, link menus, and their descendants.

    The flag is ignored on an article's own header and on wrappers around most of the prose and any headline.
    """
    cumulative_prose = np.cumulative_sum(
        [block.prose for block in page.blocks], include_initial=True
    ).tolist()
    cumulative_chars = np.cumulative_sum(
        [len(block.text) for block in page.blocks], include_initial=True
    ).tolist()
    content_ancestors: set[Element] = set()
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in content_ancestors:
            content_ancestors.update((element, element.parent or element))
    boilerplate: set[Element] = set()
    for element in page.elements[1:]:
        prose_length, text_length = (
            sums[element.end] - sums[element.first]
            for sums in (cumulative_prose, cumulative_chars)
        )
        is_flagged = element.is_furniture
        if is_flagged and (element in content_ancestors or element.may_wrap_page):
            is_article_header = (
                element in content_ancestors and element.parent.in_article
            )
            is_wrapper = (
                element.tag != "header"
                and 2 * prose_length > cumulative_prose[-1]
                and (element in content_ancestors or not content_ancestors)
            )
            is_flagged = not (is_article_header or is_wrapper)
        is_menu = (
            element.tag in ("div", "ol", "section", "ul")
            and 3 * prose_length < text_length
            and element not in content_ancestors
        )
        if (
            is_flagged
            or element.parent in boilerplate
            or is_menu
            and prose_length < _MENU_PROSE
        ):
            boilerplate.add(element)
    return boilerplate


def _article_block_range(main_slot: Element, page: Page) -> tuple[int, int]:
    """Return the half-open block range of the article containing `main_slot`.

    Uses the enclosing `article` element if there is one. Otherwise the range covers the slot, siblings with the
    same label, the preceding headline and, if that headline is a sibling, the adjacent paragraphs.
    """
    for element in (main_slot, *_ancestors(main_slot)):
        if element.tag == "article":
            return element.first, element.end
    siblings = main_slot.parent.children if main_slot.parent else [main_slot]
    is_named = main_slot.tag == "section" or main_slot.label != f"{main_slot.tag} "
    parts = [
        sibling
        for sibling in siblings
        if sibling is main_slot or is_named and sibling.label == main_slot.label
    ]
    start, end = parts[0].first, parts[-1].end
    if any(block.element.tag == "h1" for block in page.blocks[start:end]):
        return start, end
    if headlines := [
        sibling.first
        for sibling in siblings
        if sibling.tag == "h1" and sibling.first < start
    ]:
        for sibling in siblings:
            end = (
                sibling.end
                if sibling.first == end and sibling.tag in ("blockquote", "p", "pre")
                else end
            )
        for sibling in reversed(siblings):
            start = (
                sibling.first
                if headlines[-1] < sibling.end == start
                and sibling.tag in _PARAGRAPH_TAGS
                else start
            )
    nearby_headlines = (
        i
        for i in range(max(start - 3, 0), start + 1)
        if page.blocks[i].element.tag == "h1"
    )
    return max(nearby_headlines, default=start), end


def _ancestors(element: Element) -> Iterator[Element]:
    while element := element.parent:
        yield element
