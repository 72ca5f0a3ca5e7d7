"""Main text of web pages from the ratios of their tag paths.

Blocks of a page that share a path from the root look alike, and article text
differs from its surroundings by path: long blocks with much punctuation and
few links. Text length and punctuation are summed per path, lifted within
landmarks such as ``article``, and smoothed over neighbouring blocks. Blocks
above the page's threshold show where the article is; the element that holds
most of their text is kept whole, with its headings, short items and links.
Menus, adverts and comments are left out wherever the markup names them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm.words import text_batches

# A comment, a declaration, or a tag whose quoted attributes may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"(?<!\S)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on in a line of text; all others start a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same or a block element closes.
CLOSED_BY_BLOCK = frozenset(["p"])
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
#: Elements that hold an article.
LANDMARKS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are a part of an article, never all of it.
PARTS = HEADINGS | frozenset("p li ul ol dl dt dd blockquote pre figure figcaption".split())
#: Elements that never hold an article, and those that may be wrapped around one.
ASIDE = frozenset("head nav footer aside button select dialog svg".split())
WRAPPERS = frozenset(["form", "header"])
#: Classes, ids and roles of menus, adverts and comments.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts ad-banner ad-container ad-slot adsbygoogle promo promoted "
    "sponsor sponsored breadcrumb breadcrumbs menu main-menu main-nav nav navbar nav-menu navigation "
    "site-nav toolbar footer site-footer page-footer contentinfo comment comments comment-list "
    "comments-area comments-list comments-section comment-section disqus disqus-thread replies "
    "cookie cookies cookie-banner cookie-notice consent".split()
)
#: Those of other surroundings, which some pages also give to what holds the article.
WRAPPER_NAMES = frozenset(
    "banner complementary masthead modal newsletter notice popup related related-articles "
    "related-posts share share-buttons sharing sidebar site-header social social-share subscribe "
    "widget widget-area".split()
)
#: Single words of all these names, which also count inside longer names, unless
#: the name begins with a word that tells what a page has or lacks.
NAME_WORDS = frozenset(name for name in ASIDE_NAMES | WRAPPER_NAMES if "-" not in name)
TELLING = frozenset("has no not with without is hide show".split())
#: How far a landmark lifts the score of a path.
LIFT = 2
#: Share of the high-scoring text that the article's element holds.
MOST = 0.75
PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：]")


def names_surroundings(token: str) -> bool:
    """Whether a class, id or role like ``reader-comments`` names surroundings."""
    first, *rest = token.split("-")
    return bool(rest) and first not in TELLING and not NAME_WORDS.isdisjoint((first, *rest))


class Element:
    """An element of a page; ``aside`` is 1 if it may wrap an article, 2 if it does not."""

    __slots__ = ("name", "path", "parent", "aside", "landmark")

    def __init__(self, name: str, path: str, parent: int, aside: int, landmark: int):
        self.name, self.path, self.parent, self.aside, self.landmark = name, path, parent, aside, landmark


def page_elements(page: str) -> tuple[list[Element], list[tuple[int, int, str, bool]]]:
    """Elements of a page, parents first, and its runs of text.

    A run has the number of its block, its element, the text, and whether it
    is linked. Inline elements count as their parent unless they are an aside.
    """
    elements = [Element("", "", 0, 0, 0)]
    # Per open element: name, number, in a link.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    runs: list[tuple[int, int, str, bool]] = []
    end, raw_until, block = 0, 0, 0
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(name for name, *_ in stack[depth:])
        del stack[depth:]

    for tag in MARKUP.finditer(page):
        if tag.start() < raw_until:
            continue
        text = page[max(end, raw_until) : tag.start()]
        if text:
            runs.append((block, stack[-1][1], text, stack[-1][2]))
        end, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            # A line break parts words, not blocks.
            if name == "br":
                runs.append((block, stack[-1][1], " ", stack[-1][2]))
            else:
                block += 1
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if stack[depth][0] == name:
                    close(depth)
                    break
            continue
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE)
            found = closing.search(page, end)
            raw_until = end = found.end() if found else len(page)
            continue
        if name in VOID:
            continue
        closes = CLOSED_BY_BLOCK if name not in INLINE else frozenset()
        closes = closes | {name} if name in CLOSED_BY_SAME else closes
        for depth in range(len(stack) - 1, 0, -1) if any(opened[x] for x in closes) else ():
            if stack[depth][0] in closes:
                close(depth)
                break
            if stack[depth][0] not in INLINE and stack[depth][0] not in closes:
                break
        _, parent, linked = stack[-1]
        above, aside, names = elements[parent], 0, ""
        if tag[3]:
            names = " ".join("".join(found) for found in NAMES.findall(tag[3])).lower()
        if name not in ("html", "body", *LANDMARKS):
            tokens = names.replace("_", "-").split()
            # An article's own header and footer belong to it.
            own = name in ("header", "footer") and elements[above.landmark].name == "article"
            if (name in ASIDE and not own) or not ASIDE_NAMES.isdisjoint(tokens):
                aside = 2
            elif (name in WRAPPERS and not own) or not WRAPPER_NAMES.isdisjoint(tokens):
                aside = 1
            elif any(map(names_surroundings, tokens)):
                aside = 1
        number = parent
        if name not in INLINE or aside:
            number = len(elements)
            path = f"{above.path}/{name}.{names}" if names else f"{above.path}/{name}"
            landmark = number if name in LANDMARKS else above.landmark
            elements.append(Element(name, path, parent, aside, landmark))
        stack.append((name, number, linked or name == "a"))
        opened[name] += 1
    text = page[max(end, raw_until) :]
    if text:
        runs.append((block, stack[-1][1], text, stack[-1][2]))
    return elements, runs


def summed(elements: list[Element], own: list[float]) -> list[float]:
    """Sums of ``own`` over each element and all inside it."""
    for number in range(len(elements) - 1, 0, -1):
        own[elements[number].parent] += own[number]
    return own


def left_out(elements: list[Element], runs: list[tuple[int, int, str, bool]]) -> list[bool]:
    """Which elements lie in a menu, an advert, comments or other surroundings.

    What holds the page's longest landmark is none of these, whatever its name,
    nor is what holds most of the text if no landmark lies outside it.
    """
    sizes: list[float] = [0] * len(elements)
    for _, number, text, _ in runs:
        sizes[number] += len(text.strip())
    plain = list(sizes)
    sizes = summed(elements, sizes)
    within = [0] * len(elements)
    for number, element in enumerate(elements):
        within[number] = max(element.aside, within[element.parent])
    landmarks = [n for n, element in enumerate(elements) if element.name in LANDMARKS and sizes[n]]
    # Landmarks in each element; those in menus or comments do not count.
    held = summed(elements, [float(n in landmarks and within[n] < 2) for n in range(len(elements))])
    spared = {
        n
        for n, element in enumerate(elements)
        if element.aside == 1 and 2 * sizes[n] > sizes[0] and held[n] == held[0]
    }
    longest = max(landmarks, key=lambda n: (within[n] < 2, sizes[n]), default=0)
    # Comments are often articles of their own, beside one that is not marked.
    if within[longest] < 2 or not any(size for size, aside in zip(plain, within, strict=True) if aside < 2):
        while longest:
            spared.add(longest)
            longest = elements[longest].parent
    out = [False] * len(elements)
    for number, element in enumerate(elements):
        out[number] = out[element.parent] or (element.aside > 0 and number not in spared)
    return out


def page_blocks(elements: list[Element], runs: list[tuple[int, int, str, bool]]) -> list[tuple[str, int, float]]:
    """Text, element and share of linked text of each block outside the surroundings."""
    out = left_out(elements, runs)
    blocks: dict[int, tuple[int, list[str], list[int]]] = {}
    for block, number, text, linked in runs:
        if not out[number]:
            _, parts, links = blocks.setdefault(block, (number, [], []))
            parts.append(text)
            links.append(len(text) * linked)
    result = []
    for number, parts, links in blocks.values():
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            result.append((text, number, sum(links) / len(raw)))
    return result


def high_scoring(elements: list[Element], blocks: list[tuple[str, int, float]]) -> np.ndarray:
    """Places of the blocks whose tag path and surroundings speak for an article."""
    totals: dict[str, list[float]] = {}
    for text, number, linked in blocks:
        total = totals.setdefault(elements[number].path, [0, 0, 0])
        total[0] += len(text) * (1 - linked) * (LIFT if elements[number].landmark else 1)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = {path: size / n * (1 + marks / n) for path, (size, marks, n) in totals.items()}
    scores = np.array([ratios[elements[number].path] for _, number, _ in blocks])
    smooth = np.convolve(np.pad(scores, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    fused = np.sqrt(scores * smooth)
    limit = min(0.5 * fused.std(), fused.max())
    return np.flatnonzero((fused >= limit) & (np.array([linked for *_, linked in blocks]) < 0.5))


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by one space."""
    elements, runs = page_elements(page or "")
    blocks = page_blocks(elements, runs)
    if not blocks:
        return ""
    high = high_scoring(elements, blocks).tolist()
    if not high:
        # Nothing but links: an article only where the markup says so.
        return " ".join(text for text, number, _ in blocks if elements[number].landmark)
    # The blocks of an element and all inside it follow one another.
    first, last = [len(blocks)] * len(elements), [-1] * len(elements)
    for place, (_, number, _) in enumerate(blocks):
        first[number], last[number] = min(first[number], place), place
    for number in range(len(elements) - 1, 0, -1):
        parent = elements[number].parent
        first[parent], last[parent] = min(first[parent], first[number]), max(last[parent], last[number])
    sizes: list[float] = [0] * len(elements)
    for place in high:
        text, number, linked = blocks[place]
        sizes[number] += len(text) * (1 - linked)
    sizes = summed(elements, sizes)

    def whole(number: int) -> int:
        """The element of the article that ``number`` is in or a part of."""
        while elements[number].name in PARTS:
            number = elements[number].parent
        return elements[number].landmark or number

    holder = whole(max(n for n, size in enumerate(sizes) if size >= MOST * sizes[0]))
    # A headline often stands just outside the element with the text.
    above = holder
    while above and not elements[holder].landmark:
        above = elements[above].parent
        added = [*range(first[above], first[holder]), *range(last[holder] + 1, last[above] + 1)]
        if any(blocks[n][2] >= 0.5 or elements[blocks[n][1]].landmark for n in added):
            break
        if any(elements[blocks[n][1]].name in HEADINGS for n in added if n < first[holder]):
            holder = above
    kept = set(range(first[holder], last[holder] + 1))
    if not elements[holder].landmark:
        # Links before the text are a menu, and so are those at the page's end.
        ends = range(high[-1] + 1, len(blocks)) if elements[holder].name in ("", "html", "body") else ()
        kept -= {n for n in (*range(high[0]), *ends) if blocks[n][2] >= 0.8}
    for place in high:
        if place not in kept:
            other = whole(blocks[place][1])
            apart = first[other] > last[holder] or last[other] < first[holder]
            kept |= set(range(first[other], last[other] + 1)) if apart else {place}
    return " ".join(blocks[place][0] for place in sorted(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Null and empty pages, and those without an article, have an empty text.
    Repeated rows stay, other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string"
    )
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
