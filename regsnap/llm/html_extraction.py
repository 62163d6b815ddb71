"""Extract the main text of web pages using tag-path ratios.

Templates put an article's paragraphs under one tag path, and menus, teasers and comments under
others (Wu et al., 2013). Text length and punctuation are aggregated per path, both as totals and
as averages per container. The four features are combined into one score, smoothed over the tree
so that headings and lists inherit the score of nearby prose, and compared with a threshold.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from regsnap.llm.batches import Columns, map_texts
from regsnap.llm.html_blocks import Block, Page, TagPath

THRESHOLD = 0.7

# Tags and name tokens that mark boilerplate. A header inside an article is not boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADER_MARKERS = frozenset({"header", "masthead"})
_BOILERPLATE_MARKERS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer form gdpr login menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond responses search share "
    "sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "widget".split()
)

# Name tokens that identify an article, and the tokens allowed alongside them.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_BODY_NAMES = _ARTICLE_NAMES | frozenset(
    "blog body content main news single text".split()
)

# Tags and name tokens that mark a heading.
_HEADING_MARKERS = frozenset("h1 h2 h3 heading headline title".split())

# Elements that can act as content containers, and elements whose text counts toward their parent.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_PROSE_TAGS = frozenset("blockquote dl hgroup li ol ul".split())

_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，！？：；]")

# Score multipliers for each level of upward propagation, and for text outside the main article.
_DECAY_PER_LEVEL = 1 / 4
_OUTSIDE_ARTICLE_WEIGHT = 1 / 2

# Multiplier for text outside a plain article when that article is the page's only content marker.
_OUTSIDE_SOLE_MARKER_WEIGHT = 1e-4

# A headline and its adjacent introduction can be up to two levels away from the main text.
_HEADLINE_DECAY = _DECAY_PER_LEVEL**2


@dataclass
class _TextStats:
    """Text statistics for one tag path."""

    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    elements: set[int] = field(default_factory=set)
    containers: set[int] = field(default_factory=set)

    def fused(self) -> float:
        """Return the geometric mean of length, punctuation and their per-container averages."""
        length = self.chars - self.link_chars
        punctuation = 1 + self.punctuation * length / self.chars
        ratios = length / len(self.containers), punctuation / len(self.containers)
        return math.prod([length, punctuation, *ratios]) ** (1 / 4)


def _compute_text_stats(page: Page) -> dict[TagPath, _TextStats]:
    path_stats: dict[TagPath, _TextStats] = defaultdict(_TextStats)
    for block in page.blocks:
        stats = path_stats[block.path]
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
        stats.elements.add(block.element)
        stats.containers.add(block.container)
    return path_stats


def _is_mostly_links(item: Block | _TextStats) -> bool:
    return 2 * item.link_chars > (
        len(item.text) if isinstance(item, Block) else item.chars
    )


def _is_title_heading(title: str, block: Block) -> bool:
    """Return whether the block is a heading that makes up at least half of the title."""
    is_heading = (
        block.path.tag in _HEADING_MARKERS or block.path.names & _HEADING_MARKERS
    )
    return (
        bool(is_heading) and len(title) <= 2 * len(block.text) and block.text in title
    )


def _find_outermost_matches(
    page: Page, predicate: Callable[[TagPath], object]
) -> dict[TagPath, TagPath]:
    """Map each matching path and its descendants to the outermost enclosing match."""
    outermost = {}
    for path in page.paths[1:]:
        if path.parent in outermost or predicate(path):
            outermost[path] = outermost.get(path.parent, path)
    return outermost


class _PageOutline:
    """Page structure inferred from markup: boilerplate (``furniture``), ``headline`` and articles.

    The headline is the heading that matches the title, falling back to the first candidate h1.
    """

    def __init__(self, page: Page) -> None:
        self.article_of = _find_outermost_matches(page, self._is_article)
        self._named = _find_outermost_matches(
            page, lambda p: p.tag == "main" or p.names & _BODY_NAMES
        )
        excluded = _find_outermost_matches(page, self._is_certainly_furniture)
        candidates = [path for path in page.paths if path not in excluded]
        title_paths = [
            b.path
            for b in page.blocks
            if _is_title_heading(page.title, b) and b.path not in excluded
        ]
        self.is_titled = bool(title_paths)
        headings = (path for path in candidates if path.tag == "h1")
        self.headline = min(
            title_paths or headings, key=lambda path: path.tag != "h1", default=None
        )
        main = next(filter(self._is_main, candidates), None)
        # On wrappers of the headline or main content, names like "with-sidebar" describe layout.
        wrappers = {path for path in page.paths if path.tag in ("html", "body")}
        for path in (self.headline, main):
            while path:
                wrappers.add(path)
                path = path.parent

        def is_boilerplate(path: TagPath) -> object:
            return path in excluded or (
                path not in wrappers and _get_markers(path) & _BOILERPLATE_MARKERS
            )

        self.furniture = _find_outermost_matches(page, is_boilerplate).keys()

    @staticmethod
    def _is_main(path: TagPath) -> bool:
        return path.tag == "main" or {"main"} <= path.names <= _BODY_NAMES

    @staticmethod
    def _is_article(path: TagPath) -> object:
        has_article_name = path.tag in _CONTAINER_TAGS and path.names & _ARTICLE_NAMES
        return path.tag == "article" or (has_article_name and path.names <= _BODY_NAMES)

    def _is_certainly_furniture(self, path: TagPath) -> object:
        is_page_header = (
            _get_markers(path) & _HEADER_MARKERS and path not in self.article_of
        )
        return path.tag in _BOILERPLATE_TAGS or (
            is_page_header and path.tag not in ("html", "body")
        )

    def home(self, path: TagPath, num_elements: int = 1) -> TagPath:
        """Return the content container for text spanning ``num_elements`` elements at ``path``."""
        if path in self.article_of:
            return self.article_of[path]
        container = (
            path
            if path.tag in _CONTAINER_TAGS and num_elements == 1
            else path.parent or path
        )
        while container.tag in _PROSE_TAGS:
            container = container.parent
        return container

    def lead_article(self, text_paths: Iterable[TagPath]) -> TagPath | None:
        """Return the non-empty article with the headline, else the only non-empty one, or None."""
        articles = {
            self.article_of.get(path)
            for path in text_paths
            if path is not self.headline
        }
        articles -= {None}
        articles = articles & {self.article_of.get(self.headline)} or articles
        return articles.pop() if len(articles) == 1 else None

    def is_only_mark(self, article: TagPath, text_paths: Iterable[TagPath]) -> bool:
        """Return whether the article is the page's only content marker.

        Requires no headline, only generic content names on the article, and no text outside an
        article that is marked as content.
        """
        other_content = (
            path
            for path in text_paths
            if path in self._named and path not in self.article_of
        )
        return (
            not self.headline
            and article.names <= _BODY_NAMES
            and not any(other_content)
        )


def _get_markers(path: TagPath) -> frozenset[str]:
    return path.names | {path.tag}


def _smooth_scores(
    page: Page,
    container_scores: dict[TagPath, float],
    isolated: Container[TagPath] = (),
) -> dict[TagPath, float]:
    """Propagate scores to descendants in full, and to ancestors and isolated paths with decay."""
    scores = defaultdict(float, container_scores)
    for path in reversed(page.paths[1:]):
        scores[path.parent] = max(scores[path.parent], _DECAY_PER_LEVEL * scores[path])
    for path in page.paths[1:]:
        scores[path] = max(
            scores[path],
            scores[path.parent] * (_DECAY_PER_LEVEL if path in isolated else 1),
        )
    return scores


def _find_isolated_sections(
    page: Page, path_stats: dict[TagPath, _TextStats]
) -> set[TagPath]:
    """Find divs directly under the body, and repeated multi-part divs such as comments."""
    part_counts = Counter(
        path.parent for path, stats in path_stats.items() if len(stats.containers) > 1
    )
    divs = (path for path in page.paths if path.tag == "div")
    return {
        d
        for d in divs
        if d.parent.tag == "body" or part_counts[d] + (d in path_stats) > 1
    }


def _score_paths(
    page: Page, path_stats: dict[TagPath, _TextStats]
) -> dict[TagPath, float]:
    """Return each non-boilerplate text path's smoothed score, relative to the best container."""
    outline = _PageOutline(page)
    raw_scores = {
        path: stats.fused()
        for path, stats in path_stats.items()
        if path not in outline.furniture
    }
    container_by_path = {
        path: outline.home(path, len(path_stats[path].elements)) for path in raw_scores
    }
    text_paths = [path for path, score in raw_scores.items() if score]
    article = outline.lead_article(text_paths)
    is_sole_marker = article and outline.is_only_mark(article, text_paths)
    outside_weight = (
        _OUTSIDE_SOLE_MARKER_WEIGHT if is_sole_marker else _OUTSIDE_ARTICLE_WEIGHT
    )
    header = outline.home(outline.headline or page.paths[0])
    # Proximity matters less if the heading does not match the title, as it may be the site name.
    proximity = _smooth_scores(page, {header: 1.0})
    floor = _HEADLINE_DECAY if outline.is_titled else 1 / 2
    container_scores: dict[TagPath, float] = defaultdict(float)
    for path, container in container_by_path.items():
        container_scores[container] += (
            raw_scores[path]
            * max(proximity[path], floor)
            * (1 if container is article else outside_weight)
        )
    best_path, best_score = max(
        container_scores.items(), key=lambda entry: entry[1], default=(None, 0)
    )
    smoothed = _smooth_scores(
        page,
        container_scores,
        _find_isolated_sections(page, path_stats) - outline.article_of.keys(),
    )
    for path, container in container_by_path.items():
        is_intro = (
            container is header
            and header.tag not in ("", "html", "body")
            and proximity[best_path] == 1
        )
        if is_intro or (path is outline.headline and outline.is_titled):
            smoothed[path] /= _HEADLINE_DECAY
    return (
        {path: smoothed[path] / best_score for path in raw_scores} if best_score else {}
    )


def html_to_main_text(source: str, threshold: float = THRESHOLD) -> str:
    """Return the blocks whose paths score at least ``threshold`` times the best, one per line."""
    page = Page(source)
    path_stats = _compute_text_stats(page)
    content_paths = {
        path
        for path, score in _score_paths(page, path_stats).items()
        if score >= threshold
    }
    menu_paths = {
        path
        for path in content_paths
        if _is_mostly_links(path_stats[path]) and path.tag != "h1"
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if block.path in content_paths
        and not (block.path in menu_paths and _is_mostly_links(block))
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the ``html`` column with its main ``text``, in one scan and without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed
    and joined with newlines in document order. A ``<br>`` ends a block. Pages may have any length
    or depth and may contain unclosed tags. Null, empty and boilerplate-only pages yield an empty
    string, and paths with tied scores are all included. Rows are processed independently. An
    existing ``text`` column is overwritten, and all other columns pass through.
    """

    def extract_batch(sources: Sequence[str]) -> Columns:
        return {"text": [html_to_main_text(source, threshold) for source in sources]}

    return pages.withColumn(
        "text", map_texts("html", extract_batch, "text string")["text"]
    ).drop("html")
