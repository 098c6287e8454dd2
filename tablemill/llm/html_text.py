"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestor
containers with decreasing weights. Container scores are discounted by link density. The top-scoring
container is kept, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.html_tree import HEADING_TAGS, Element, Page, Paragraph

# Tags, and keywords in class names, ids and roles, that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice notices overlay pager pagination popup promo promotion recommended
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as "has-sidebar" and "tag-cookies" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_PAGE_ROOT_TAGS = frozenset("body html main".split())
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd dt figcaption li p pre".split())

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MIN_LOOSE_CHARS = 80
_MAX_BYLINE_CHARS = 60
_MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's article text as ``output``, with paragraphs in order between blank lines.

    Character references are decoded, and whitespace within a paragraph is collapsed. Menus, page
    headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis, with no limit on page length or nesting depth. Score ties go to
    the first container. All rows, including duplicates, and all other columns are preserved, but an
    existing ``output`` column is overwritten. Empty input returns no rows. There is no shuffle.
    """
    return pages.withColumn(output, main_text(column(html_col)))


def main_text(html: Column) -> Column:
    """Build the column expression used by ``extract_main_text``."""

    @F.arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py() or "") for page in pages], pa.string()
        )

    return extract_articles(F.make_valid_utf8(html))


def extract_article_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(
        html,
        lambda names: bool(names and _tokenise_names(names) & _BOILERPLATE_KEYWORDS),
    )
    boilerplate = _find_boilerplate(page)
    paragraphs = [
        paragraph
        for paragraph in page.paragraphs
        if paragraph.element not in boilerplate
    ]
    if not paragraphs:
        return ""
    comments = _find_comment_threads(page.elements, paragraphs)
    paragraphs = [
        paragraph for paragraph in paragraphs if paragraph.element not in comments
    ]
    selected = _ScoredTree(page.elements, paragraphs).article_elements()
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


class _ScoredTree:
    """An element tree annotated with subtree text lengths and container scores."""

    def __init__(self, elements: list[Element], paragraphs: list[Paragraph]):
        self.chars = _sum_subtrees(
            elements, ((p.element, len(p.text)) for p in paragraphs)
        )
        self.link_chars = _sum_subtrees(
            elements, ((p.element, p.link_chars) for p in paragraphs)
        )
        self.elements = [element for element in elements if self.chars[element]]
        self.titled = _find_tag_with_ancestors(self.elements, "h1")
        self.articles = sum(element.tag == "article" for element in self.elements)
        self.container: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            is_container = element.tag in _CONTAINER_TAGS
            self.container[element] = (
                element if is_container else self.container[element.parent]
            )

        self.points: Counter[Element] = Counter()
        for paragraph in paragraphs:
            score = _score_paragraph(paragraph.text)
            for weight, container in zip(
                _ANCESTOR_SCORE_WEIGHTS, self._containers(paragraph.element)
            ):
                self.points[container] += (
                    weight * score * (1 - self._link_density(container))
                )

    def article_elements(self) -> set[Element]:
        """Return the best container, related siblings and their descendants, except link lists."""
        roots, selected = self._roots(), set()
        for element in self.elements:
            if (
                element in roots or element.parent in selected
            ) and not self._is_link_list(element):
                selected.add(element)
        return selected

    def _roots(self) -> set[Element]:
        best = max(self.points, key=self._score)
        threshold = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * self.points[best])
        best = next(
            (
                ancestor
                for ancestor in self._containers(best)
                if ancestor.tag == "article"
            ),
            best,
        )
        is_full_article = best.tag == "article"
        while best.parent and self.chars[best.parent] == self.chars[best]:
            best = best.parent

        subtree_max = self.points.copy()
        for element in reversed(self.elements):
            subtree_max[element.parent] = max(
                subtree_max[element.parent], subtree_max[element]
            )

        def is_continuation(sibling: Element) -> bool:
            if is_full_article:
                return sibling.tag == "article" and subtree_max[sibling] >= threshold
            matches_best = (sibling.tag, sibling.names) == (
                best.tag,
                best.names,
            ) and bool(best.names)
            return (
                matches_best
                or sibling.tag == best.tag == "section"
                or subtree_max[sibling] >= threshold
            )

        # An article starts at its title, if it has one.
        siblings = [
            element for element in self.elements if element.parent is best.parent
        ]
        best_index = siblings.index(best)
        title_indices = [i for i in range(best_index) if siblings[i].tag == "h1"] + [
            best_index
        ] * (best in self.titled)
        start = max(title_indices, default=0)
        continuation_indices = (
            i for i in range(start, len(siblings)) if is_continuation(siblings[i])
        )
        root_indices = [best_index, *title_indices[-1:], *continuation_indices]
        first, last = min(root_indices), max(root_indices)
        text_siblings = (
            sibling
            for i, sibling in enumerate(siblings[start:], start)
            if sibling.tag not in _CONTAINER_TAGS and not is_full_article
            if first < i < last or self.chars[sibling] >= _MIN_LOOSE_CHARS
        )
        return {*(siblings[i] for i in root_indices), *text_siblings}

    def _is_link_list(self, element: Element) -> bool:
        """Check whether an element is a list of links rather than link-heavy prose."""
        if (
            element.tag in _PROSE_TAGS
            or self._link_density(element) <= _MAX_LINK_DENSITY
        ):
            return False
        return self.points[element] < _MIN_SIBLING_SCORE and not _is_article(element)

    def _score(self, container: Element) -> float:
        bonus = _ARTICLE_BONUS * _is_article(container)
        if container.tag == "article":
            # When a page has several article elements, untitled ones are usually teasers.
            bonus *= 2 * (container in self.titled or self.articles == 1)
        return self.points[container] + bonus * (1 - self._link_density(container))

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / self.chars[element]

    def _containers(self, element: Element) -> Iterator[Element]:
        """Yield the containers among an element and its ancestors, nearest first."""
        while container := self.container[element]:
            yield container
            element = container.parent


def _score_paragraph(text: str) -> float:
    commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
    return min(len(text) / _FULL_PARAGRAPH_CHARS, 1) * (
        1 + commas + min(len(text) / 100, 3)
    )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose tags or names mark them as boilerplate, and their descendants.

    Some sites wrap the entire page in a form or a layout element with a boilerplate name. Such a
    wrapper is not flagged if it contains the main element, or a title and most of the page's text.
    """
    elements = page.elements
    non_link_lengths = (
        (p.element, len(p.text) - p.link_chars) for p in page.paragraphs
    )
    char_counts = _sum_subtrees(elements, non_link_lengths)
    with_main, with_title = (
        _find_tag_with_ancestors(elements, tag) for tag in ("main", "h1")
    )
    boilerplate, in_article = set(), set()
    for element in elements:
        tokens = _tokenise_names(element.names)
        if element.parent in in_article or element.tag in ("article", "main"):
            in_article.add(element)
        is_header = element.tag == "header" or "header" in tokens
        is_page_header = (
            is_header and element not in in_article and not tokens & _ARTICLE_KEYWORDS
        )
        is_candidate = (
            is_page_header
            or element.tag == "form"
            or bool(tokens & _BOILERPLATE_KEYWORDS)
        )
        has_main_content = (
            element in with_title
            and 2 * char_counts[element] > char_counts[elements[0]]
        )
        is_page_root = element.tag in _PAGE_ROOT_TAGS or element in with_main
        is_wrapper = is_page_root or (has_main_content and element.tag != "header")
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or (is_candidate and not is_wrapper)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_comment_threads(
    elements: list[Element], paragraphs: list[Paragraph]
) -> set[Element]:
    """Return comment threads detected by structure rather than by name, and their descendants.

    A thread follows some prose, is outside any article, and consists mostly of similar blocks that
    each start with a byline: a short line that is neither a heading nor a sentence.
    """
    paragraph_counts = _sum_subtrees(
        elements, ((paragraph.element, 1) for paragraph in paragraphs)
    )
    start_indices: dict[Element | None, int] = {None: 0}
    for index, paragraph in enumerate(paragraphs):
        element = paragraph.element
        while element not in start_indices:
            start_indices[element], element = index, element.parent

    block_sizes = defaultdict(list)
    for block in (
        e
        for e in elements
        if paragraph_counts[e] > 1 and e.tag in ("div", "li", "section")
    ):
        first_paragraph = paragraphs[start_indices[block]]
        is_short_fragment = (
            len(first_paragraph.text) <= _MAX_BYLINE_CHARS
            and first_paragraph.text[-1] not in ".!?"
        )
        if is_short_fragment and first_paragraph.element.tag not in HEADING_TAGS:
            block_sizes[
                block.parent, block.tag, frozenset(_tokenise_names(block.names))
            ].append(paragraph_counts[block])
    candidates = {
        parent
        for (parent, *_), sizes in block_sizes.items()
        if len(sizes) > 1 and sum(sizes) >= paragraph_counts[parent] - 1
    }
    if not candidates:
        return set()

    prose_indices = (
        i
        for i, paragraph in enumerate(paragraphs)
        if len(paragraph.text) >= _MIN_LOOSE_CHARS
    )
    prose_start = next(prose_indices, len(paragraphs))
    with_title = _find_tag_with_ancestors(elements, "h1")
    comments, in_article = set(), set()
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        is_outside_article = element not in in_article and element not in with_title
        is_thread = (
            element in candidates
            and is_outside_article
            and start_indices[element] > prose_start
        )
        if is_thread or element.parent in comments:
            comments.add(element)
    return comments


def _is_article(element: Element) -> bool:
    if element.tag in ("body", "html"):
        return False
    return element.tag in ("article", "main") or bool(
        _tokenise_names(element.names) & _ARTICLE_KEYWORDS
    )


def _tokenise_names(names: str) -> set[str]:
    if not names:
        return set()
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _find_tag_with_ancestors(elements: list[Element], tag: str) -> set[Element | None]:
    """Return the elements with the given tag, and all their ancestors."""
    matches = {element for element in elements if element.tag == tag}
    for element in reversed(elements):
        if element in matches:
            matches.add(element.parent)
    return matches


def _sum_subtrees(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum the values in each element's subtree, including the element itself."""
    totals = dict.fromkeys(elements, 0)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals
