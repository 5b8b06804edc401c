"""Main content extraction from web pages using DOM tree scoring.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is then discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to be part of the same article.
"""

import re
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codelattice.llm.corpus import read_pages, sanitize_text
from codelattice.llm.html_tree import HEADING_TAGS, Element, PageTree

# Tags, ARIA roles and class/id tokens that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select svg".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe widget""".split()
)
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre".split()
)

# Fraction of a paragraph's score propagated to its parent, grandparent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_SHORT_CHARS, _PROSE_CHARS = 25, 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75
_WORD = re.compile("[a-z]+")
_CAPITAL = re.compile("(?=[A-Z][a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Paragraph:
    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        comma_count = sum(map(self.text.count, ",،、，"))
        return min(len(self.text) / _SHORT_CHARS, 1) * (
            1 + comma_count + min(len(self.text) / 100, 3)
        )


def _class_and_id_tokens(element: Element) -> list[str]:
    """Tokenize an element's classes and id. camelCase names are emitted both whole and split.

    Heading ids are ignored because they usually derive from the heading's text, not its purpose.
    """
    names = element.attributes.get("class", "")
    if element.tag not in HEADING_TAGS and "id" in element.attributes:
        names += f" {element.attributes['id']}"
    if names != names.lower():
        names = f"{names} {_CAPITAL.sub(' ', names)}".lower()
    return _WORD.findall(names)


def _subtree_sums(
    elements: list[Element], values: list[tuple[Element, int]]
) -> list[int]:
    """Return the sum of the values in each element's subtree, including the element itself."""
    totals = [0] * len(elements)
    for element, value in values:
        totals[element.index] += value
    for element in elements[:0:-1]:
        totals[element.parent.index] += totals[element.index]
    return totals


def _flag_boilerplate(tree: PageTree) -> list[bool]:
    """Flag each element that is hidden or boilerplate, or has an ancestor that is."""
    elements = tree.elements
    char_counts = _subtree_sums(
        elements, [(node.parent, len(node.value.strip())) for node in tree.texts]
    )
    landmark_counts = _subtree_sums(
        elements, [(elem, 1) for elem in elements if elem.tag in ("h1", "main")]
    )

    def is_boilerplate(element: Element) -> bool:
        attributes = element.attributes
        if not attributes and element.tag != "form":
            return element.tag in BOILERPLATE_TAGS
        if (
            element.tag in BOILERPLATE_TAGS
            or attributes.get("role", "").lower() in BOILERPLATE_ROLES
        ):
            return True
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        if element.parent.block.tag == "pre" or element.parent.tag == "code":
            return False
        # A form or a class like "with-sidebar" may wrap the whole page.
        wraps_page = (
            landmark_counts[element.index]
            and 2 * char_counts[element.index] > char_counts[0]
        )
        is_suspect = element.tag == "form" or not BOILERPLATE_WORDS.isdisjoint(
            _class_and_id_tokens(element)
        )
        return is_suspect and element.tag != "body" and not wraps_page

    flags = [False]
    for element in elements[1:]:
        flags.append(flags[element.parent.index] or is_boilerplate(element))
    return flags


def _extract_paragraphs(tree: PageTree) -> list[_Paragraph]:
    boilerplate_flags = _flag_boilerplate(tree)
    paragraphs = []
    content_nodes = (
        node for node in tree.texts if not boilerplate_flags[node.parent.index]
    )
    for _, run in groupby(content_nodes, attrgetter("run")):
        nodes = list(run)
        if text := " ".join("".join([node.value for node in nodes]).split()):
            link_chars = sum(len(node.value.strip()) for node in nodes if node.in_link)
            paragraphs.append(
                _Paragraph(nodes[0].parent.block, text, min(link_chars, len(text)))
            )
    return paragraphs


def _score_containers(
    paragraphs: list[_Paragraph], link_density: list[float]
) -> dict[Element, float]:
    scores = {}
    for paragraph in paragraphs:
        element, paragraph_score = paragraph.element, paragraph.points
        ancestor = element.parent.block if element.tag in PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor not in scores:
                has_content_token = not CONTENT_WORDS.isdisjoint(
                    _class_and_id_tokens(ancestor)
                )
                scores[ancestor] = _CONTENT_BONUS * (
                    has_content_token or ancestor.tag in CONTENT_TAGS
                )
            scores[ancestor] += weight * paragraph_score
            if ancestor.parent is None:
                break
            ancestor = ancestor.parent.block
    return {
        element: score * (1 - link_density[element.index])
        for element, score in scores.items()
    }


def _find_article_root(candidate: Element, char_counts: list[int]) -> Element:
    """Return the enclosing ``article`` element, or else the outermost wrapper with no extra text."""
    ancestor = candidate
    while ancestor is not None and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor is not None:
        return ancestor
    while (
        candidate.parent is not None
        and char_counts[candidate.parent.index] == char_counts[candidate.index]
    ):
        candidate = candidate.parent
    return candidate


def extract_main_text(page: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed."""
    tree = PageTree(page)
    elements = tree.elements
    paragraphs = _extract_paragraphs(tree)
    char_counts = _subtree_sums(
        elements, [(para.element, len(para.text)) for para in paragraphs]
    )
    link_char_counts = _subtree_sums(
        elements, [(para.element, para.link_chars) for para in paragraphs]
    )
    link_density = [
        linked / total if total else 0
        for linked, total in zip(link_char_counts, char_counts)
    ]
    scores = _score_containers(paragraphs, link_density)
    if not any(scores.values()):
        return ""
    best = max(scores, key=lambda element: (scores[element], -element.index))
    root = _find_article_root(best, char_counts)
    min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * scores[best])

    def continues_article(sibling: Element) -> bool:
        if sibling.tag == "h1":
            return sibling.index < root.index
        if root.tag == "article" and sibling.tag != "article":
            return False
        if sibling.tag == "p":
            is_long = char_counts[sibling.index] >= _PROSE_CHARS
            return is_long and link_density[sibling.index] < _PROSE_LINK_DENSITY
        return scores.get(sibling, 0) >= min_score

    def is_menu(element: Element) -> bool:
        is_container = element.block is element and element.tag not in PARAGRAPH_TAGS
        return is_container and link_density[element.index] > _MENU_LINK_DENSITY

    content_flags = [root.parent is None]
    for element in elements[1:]:
        if element.parent is root.parent:
            content_flags.append(element is root or continues_article(element))
        else:
            content_flags.append(
                content_flags[element.parent.index] and not is_menu(element)
            )
    return "\n".join(
        para.text for para in paragraphs if content_flags[para.element.index]
    )


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([extract_main_text(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add a column with the main text extracted from each row's full ``html``, without a shuffle.

    Null, empty or boilerplate-only HTML yields an empty string. Pages may be truncated, contain
    unclosed tags, and have any length or nesting depth. Score ties go to the first container.
    All rows and other columns are preserved; an existing column with the same name is replaced.
    """
    return pages.withColumn(
        column, F.arrow_udf(_extract_main_text_batch, "string")(sanitize_text("html"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = with_main_text(read_pages(spark, data_dir))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")
