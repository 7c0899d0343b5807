"""Extract the main text of web pages by removing each site's template.

1. Tasks hash every element subtree of every page, once by content and once by structure alone.
   Content hashes detect static blocks such as notices. Structure hashes detect dynamic blocks, such
   as ads and link lists, whose text changes from page to page.
2. Spark counts the hashes per host, deduplicating copies of the same article. Subtrees that appear
   on a large share of a host's pages form its template.
3. Each page is joined to its host's template, and the matching subtrees are removed.

Repeated text is not always template text, because articles quote each other. Prose inside the
article is therefore removed only if it appears on nearly every page of the host. Hosts with too few
pages have no template, and templates never cover blocks unique to one page; in those cases
boilerplate can only be detected from the page's own markup.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from rxweave.llm.arrays import lengths_to_offsets, to_list_array
from rxweave.llm.corpus import (
    SHARD_BYTES,
    map_chunks,
    self_cleaning,
    text_or_empty,
    unused_name,
    with_computed_columns,
)
from rxweave.llm.markup import HEADING_TAGS, PROSE_TAGS, Element, Page
from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize

_HOST_PATTERN = r"://(?:[^/?#]*@)?([^/?#]*)"
_HASHED_SCHEMA = "host STRING, article BIGINT, subtrees ARRAY<BIGINT>"
_EXTRACTED_SCHEMA = "text STRING, n_template_chars BIGINT, n_furniture_chars BIGINT"


@self_cleaning
def learn_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.2,
    everywhere: float = 0.9,
) -> DataFrame:
    """Learn a template per `host` from the `url` and `html` of its `n_pages` pages.

    `recurring` lists the hashes of subtrees found in at least `min_pages` of the host's distinct
    articles and in at least a `min_share` fraction of them. `constant` lists those that also reach
    the `everywhere` fraction. Both lists are bounded by (average subtrees per page / `min_share`),
    regardless of the host's page count. Pages with no host or no text are ignored, and hosts with
    no template are omitted.
    """
    if min_pages < 2 or not 0 < min_share <= everywhere <= 1:
        raise ValueError(
            "it takes two pages to recur, and 0 < min_share <= everywhere <= 1"
        )
    pages_with_host = pages.select(
        _extract_host().alias("host"), _html_bytes().alias("text")
    ).filter("host <> ''")
    hashed_pages = materialize(
        map_chunks(pages_with_host, _hash_subtrees, _HASHED_SCHEMA, SHARD_BYTES)
    )
    articles = hashed_pages.groupBy("article", "host").agg(
        expr("min(subtrees) AS subtrees"), expr("count(*) AS copies")
    )
    # A null subtree is a sentinel for the whole page, so one aggregation also gives per-host totals.
    counts = materialize(
        articles.filter("size(subtrees) > 0")
        .selectExpr(
            "host", "copies", "explode(array_append(subtrees, NULL)) AS subtree"
        )
        .groupBy("subtree", "host")
        .agg(expr("count(*) AS n"), expr("sum(copies) AS n_pages"))
        .filter(f"n >= {min_pages}")
    )
    host_stats = materialize(
        counts.groupBy("host").agg(
            expr("max(n) AS n_articles"),
            expr("max(n_pages) AS n_pages"),
            expr("count(*) AS n_subtrees"),
        )
    )
    subtree_counts = counts.filter("subtree IS NOT NULL").drop("n_pages")
    constant_expr = f"IF(n >= {everywhere} * n_articles, subtree, NULL)"
    return (
        salted_join(subtree_counts, host_stats, ["host"], "n_subtrees", col("subtree"))
        .filter(f"n >= {min_share} * n_articles")
        .groupBy("host", "n_pages")
        .agg(
            expr("sort_array(collect_list(subtree)) AS recurring"),
            expr(f"sort_array(collect_list({constant_expr})) AS constant"),
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, *, trust_markup: bool = True
) -> DataFrame:
    """Add each page's main `text`: one block per line, in page order, with whitespace collapsed.

    `templates` is a stored result of `learn_templates`; by default it is learned from `pages`.
    `n_template_chars` counts the characters removed by the template. With `trust_markup`, any
    remaining text that the page marks as boilerplate (menus, ads, comments, etc.) or that lies
    outside a declared article is also removed and counted in `n_furniture_chars`. Scripts, styles
    and tags never count as text.

    Null or empty html produces empty text. No template is applied if `url` is null or has no host.
    All rows are preserved, and duplicate rows get the same text. Pages are parsed in full
    regardless of length or depth, and ties between article candidates go to the first. Other
    columns and empty DataFrames are handled as described in the package documentation.
    """
    if templates is None:
        templates = learn_templates(pages)
    host_col, recurring_col, constant_col = map(
        unused_name, ("host", "recurring", "constant")
    )
    template_hashes = templates.select("host", "n_pages", "recurring", "constant")
    joined = salted_join(
        pages.withColumn(
            host_col,
            coalesce(nullif(_extract_host(), lit("")), _salted_placeholder_host()),
        ),
        template_hashes.toDF(host_col, "n_pages", recurring_col, constant_col),
        [host_col],
        "n_pages",
        struct("url", "html"),
        "left",
    )
    inputs = {
        "text": _html_bytes(),
        "recurring": col(recurring_col),
        "constant": col(constant_col),
    }
    extract = partial(_extract_chunk, trust_markup)
    return with_computed_columns(
        joined, inputs, extract, _EXTRACTED_SCHEMA, SHARD_BYTES
    ).drop(host_col, recurring_col, constant_col)


def _extract_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _salted_placeholder_host() -> Column:
    """Return a join key that matches no real host, salted per page to avoid shuffle skew."""
    return concat(lit("/"), xxhash64("url", "html"))


def _html_bytes() -> Column:
    return text_or_empty("html").cast("binary")


def _parse_pages(chunk: pa.RecordBatch) -> Iterable[Page]:
    style_cache = {}
    return (
        Page(source.as_py().decode("utf-8-sig", "replace"), style_cache)
        for source in chunk["text"]
    )


class _PrunedPage:
    """Tracks the remaining content of a page as subtrees are deleted."""

    def __init__(self, page: Page):
        self.page = page
        self._kept = bytearray([True]) * len(page.pieces)
        self.elements = page.elements[1:]

    def delete(self, predicate: Callable[[Element], bool]) -> int:
        """Delete the outermost matching elements and return the number of characters removed."""
        n_removed, deleted_end, remaining = 0, 0, []
        for element in self.elements:
            if element.first < deleted_end:
                continue
            if predicate(element):
                n_removed += self.delete_pieces(
                    element.first, deleted_end := element.end
                )
            else:
                remaining.append(element)
        self.elements = remaining
        return n_removed

    def delete_pieces(self, start: int, end: int) -> int:
        pieces = self.page.pieces
        n_removed = sum(
            len(pieces[i][0].strip()) for i in range(start, end) if self._kept[i]
        )
        self._kept[start:end] = bytes(end - start)
        return n_removed

    def pieces(self) -> list[tuple[str, Element, int]]:
        return [
            piece
            for piece, is_kept in zip(self.page.pieces, self._kept, strict=True)
            if is_kept
        ]

    def prose_sizes(self) -> Callable[[Element], int]:
        """Return a function that counts an element's remaining non-link characters."""
        flagged_pieces = zip(self.page.pieces, self._kept, strict=True)
        sizes = (
            len(text.strip()) * (is_kept and not owner.in_link)
            for (text, owner, _), is_kept in flagged_pieces
        )
        prefix_sums = list(accumulate(sizes, initial=0))
        return lambda element: prefix_sums[element.end] - prefix_sums[element.first]

    def text(self) -> str:
        blocks = groupby(self.pieces(), itemgetter(2))
        lines = (
            " ".join("".join(piece[0] for piece in block).split())
            for _, block in blocks
        )
        return "\n".join(filter(None, lines))


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that the markup identifies as boilerplate, excluding article headers.

    A wrapper around the headline and most of the text is kept even if labeled as boilerplate.
    """
    in_content = set()
    has_headline = set()
    boilerplate = set()
    for element in reversed(page.elements):
        if (
            element in has_headline
            or element.style.tag == "h1"
            or element.style.role == "main"
        ):
            has_headline.add(element.parent)
    for element in page.elements:
        role = element.style.role
        if role in ("article", "main") or element.parent in in_content:
            in_content.add(element)
        is_wrapper = element in has_headline and 2 * element.size > page.root.size
        if (
            role == "furniture"
            and not is_wrapper
            or role == "header"
            and element not in in_content
        ):
            boilerplate.add(element)
    return boilerplate


def _find_article(pruned: _PrunedPage, trust_markup: bool) -> tuple[Element, bool]:
    """Return the element containing the page's prose and whether the markup declares an article.

    Candidates are the declared articles, falling back to the containers of text blocks. The result
    is the lowest common ancestor of the candidates at the DOM path with the most prose.
    """
    for role in ("article", "main") if trust_markup else ():
        if declared := [
            element for element in pruned.elements if element.style.role == role
        ]:
            prose_size = pruned.prose_sizes()
            return (
                _find_heaviest_path_container(
                    {element: prose_size(element) for element in declared}
                ),
                True,
            )
    container_of, container_sizes = {}, Counter()
    for element in pruned.page.elements:
        is_container = element.block is element and element.style.tag not in PROSE_TAGS
        container_of[element] = (
            element if is_container else container_of[element.parent]
        )
    for text, owner, _ in pruned.pieces():
        if not owner.in_link and (size := len(text.strip())):
            container_sizes[container_of[owner]] += size
    return (
        _find_heaviest_path_container(container_sizes)
        if container_sizes
        else pruned.page.root
    ), False


def _find_heaviest_path_container(sizes: dict[Element, int]) -> Element:
    size_by_path = Counter()
    for element, size in sizes.items():
        size_by_path[element.path] += size
    heaviest_path = max(size_by_path, key=size_by_path.get)
    ancestor, *others = (element for element in sizes if element.path == heaviest_path)
    for other in others:
        while not ancestor.holds(other):
            ancestor = ancestor.parent
    return ancestor


def _hash_subtrees(chunk: pa.RecordBatch) -> dict:
    article_hashes = []
    subtree_hashes = []
    hash_counts = []
    for page in _parse_pages(chunk):
        pruned = _PrunedPage(page)
        pruned.delete(_find_boilerplate(page).__contains__)
        article, is_declared = _find_article(pruned, trust_markup=True)
        if is_declared:
            _delete_outside_article(pruned, article)
        article_hashes.append(
            xxh3_64_intdigest("".join(text for text, _, _ in pruned.pieces()))
        )
        blocks = [element for element in page.elements if element.block is element]
        hashes = {element.content for element in blocks} | {
            element.shape for element in blocks
        }
        subtree_hashes += sorted(hashes)
        hash_counts.append(len(hashes))
    return {
        "host": chunk["host"],
        "article": np.array(article_hashes, np.uint64).view(np.int64),
        "subtrees": to_list_array(
            np.array(subtree_hashes, np.uint64).view(np.int64),
            lengths_to_offsets(hash_counts),
        ),
    }


def _delete_outside_article(pruned: _PrunedPage, article: Element) -> int:
    n_trailing = pruned.delete_pieces(article.end, len(pruned.page.pieces))
    return pruned.delete_pieces(0, article.first) + n_trailing


def _extract_chunk(trust_markup: bool, chunk: pa.RecordBatch) -> dict:
    def to_hash_set(hashes: pa.ListScalar) -> set[int]:
        return (
            set(hashes.values.to_numpy().view(np.uint64).tolist())
            if hashes.is_valid
            else set()
        )

    templates = (map(to_hash_set, chunk[name]) for name in ("recurring", "constant"))
    results = map(
        partial(_extract_page_text, trust_markup), _parse_pages(chunk), *templates
    )
    output_cols = ("text", "n_template_chars", "n_furniture_chars")
    return dict(zip(output_cols, zip(*results, strict=True), strict=True))


def _extract_page_text(
    trust_markup: bool, page: Page, recurring: set[int], constant: set[int]
) -> tuple[str, int, int]:
    boilerplate = _find_boilerplate(page) if trust_markup else set()
    candidate_content = _PrunedPage(page)
    candidate_content.delete(
        lambda element: element in boilerplate or element.content in constant
    )
    article, is_declared = _find_article(candidate_content, trust_markup)

    pruned = _PrunedPage(page)
    n_template = pruned.delete(
        _build_template_predicate(candidate_content, article, recurring, constant)
    )
    n_boilerplate = pruned.delete(boilerplate.__contains__)
    if is_declared:
        n_boilerplate += _delete_outside_article(pruned, article)
    elif trust_markup:
        prose_size = pruned.prose_sizes()
        n_boilerplate += pruned.delete(
            lambda element: _is_outside_article(element, article)
            and 2 * prose_size(element) < element.size
        )
    return pruned.text(), n_template, n_boilerplate


def _is_outside_article(element: Element, article: Element) -> bool:
    return element.end <= article.first or article.end <= element.first


def _build_template_predicate(
    candidate_content: _PrunedPage,
    article: Element,
    recurring: set[int],
    constant: set[int],
) -> Callable[[Element], bool]:
    """Build a predicate that checks whether an element belongs to the template.

    An element outside the article matches if its content or structure recurs, unless it contains
    the page's headline. Inside the article, it must either be constant, or recur and be styled
    differently from the article's prose. If most of the article is constant, the host's pages are
    treated as versions of one article, whose prose is preserved.
    """
    chars_by_style, headline = Counter(), None
    for text, owner, _ in candidate_content.pieces():
        if article.holds(owner):
            chars_by_style[owner.block.style] += len(text)
        elif owner.block.style.tag == "h1" and owner.first < article.first:
            headline = owner.block
    dominant_style = max(chars_by_style, key=chars_by_style.get, default=None)
    if any(style.tag == "h1" for style in chars_by_style):
        headline = None
    is_mostly_original = 2 * chars_by_style.total() >= article.size

    def is_template(element: Element) -> bool:
        if _is_outside_article(element, article):
            is_recurring = element.content in recurring or element.shape in recurring
            return is_recurring and not (headline and element.holds(headline))
        if element.holds(article) or element.content not in recurring:
            return False
        style = element.style
        has_distinct_style = style != dominant_style and style.tag not in HEADING_TAGS
        is_callout = has_distinct_style and (
            bool(style.words) or style.tag in ("div", "section")
        )
        if element.content in constant:
            return is_callout or is_mostly_original
        return is_callout and 2 * element.size < article.size

    return is_template
