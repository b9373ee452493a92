"""Main text of web pages from a flat list of text blocks and a decision tree.

A page becomes a row of text blocks, without a document tree.  Each block is described by its own and its neighbours'
number of words and link density, and by the kind of element it stands in.  A decision tree trained on the
labelled blocks in ``LABELLED`` tells main text from the rest.  Names of elements are a feature for the tree too: one such as
"siteFooter" is a clear mark of what surrounds an article, while "share-of-market" only makes the tree look at the
block and its neighbours as it does outside an article.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.llm.words import slices

# elements that don't interrupt a line of text
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# elements whose content is no page text
HIDDEN = set("noscript template select button svg math object canvas audio video".split())
# the same, and up to their end tag or the end of the page nothing in them is a tag
RAW = set("script style textarea title iframe".split())
# elements that end a hidden element whose own end tag is missing
FLOW = set("""address article blockquote center dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre
section table ul""".split())
# elements, and words in class names or ids, that mark what surrounds an article
FRAME_TAGS = set("nav footer aside form menu dialog".split())
FRAME_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments cookie cookies consent disclaimer
disqus footer form header masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion related
replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# words that leave the meaning of those above as it is
PLACE_WORDS = set("""area bar block bottom box button buttons container content global group inner item items left links list main outer page
right section site top wrap wrapper""".split())
BODY_TAGS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# An element with such a mark may still hold the page's text.  It does if the text outside is shorter than this share of its own:
# if it has the page's only articles, if there are none, and if there is one outside.
ONLY_ARTICLE, NO_ARTICLE, SEEN_ARTICLE = 1.0, 0.25, 0.05
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)|<[!?][^>]*(?:>|\Z)", re.S)
VALUE = re.compile(r">|=\s*(?:[\"']|[^\s>\"'][^\s>]*)?")  # the end of a tag, or an attribute's value up to its opening quote
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "frame", "body"]
# Labelled blocks: words, link density, the same of the block before and after, then 2 if the block stands in a surrounding
# element and 1 if an element's name may say so, 1 if it stands in an article element, and 1 for main text.
LABELLED = np.array([
    (1, 1.0, 0, 0.0, 1, 1.0, 2, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 2, 0, 0), (9, 0.0, 3, 1.0, 8, 0.0, 2, 0, 0), (60, 0.0, 9, 0.0, 40, 0.0, 2, 0, 0),
    (12, 0.1, 80, 0.0, 0, 0.0, 2, 0, 0), (30, 0.2, 45, 0.0, 25, 0.0, 2, 1, 0), (4, 0.0, 70, 0.0, 90, 0.0, 2, 1, 0), (150, 0.0, 60, 0.0, 3, 1.0, 2, 0, 0),
    (8, 0.0, 1, 1.0, 70, 0.0, 0, 1, 1), (1, 0.0, 40, 0.0, 55, 0.0, 0, 1, 1), (70, 0.0, 8, 0.0, 4, 0.0, 0, 1, 1), (4, 0.0, 70, 0.0, 90, 0.1, 0, 1, 1),
    (90, 0.1, 4, 0.0, 12, 0.1, 0, 1, 1), (3, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (5, 1.0, 60, 0.0, 80, 0.0, 0, 1, 1), (3, 1.0, 40, 0.0, 9, 0.0, 0, 1, 1), (2, 1.0, 4, 1.0, 3, 1.0, 0, 1, 0), (35, 0.4, 20, 0.0, 2, 1.0, 0, 1, 1),
    (45, 0.0, 6, 0.0, 60, 0.0, 0, 0, 1), (60, 0.1, 45, 0.0, 30, 0.0, 0, 0, 1), (25, 0.0, 60, 0.1, 2, 1.0, 0, 0, 1), (18, 0.0, 30, 0.0, 22, 0.0, 0, 0, 1),
    (120, 0.2, 3, 0.0, 5, 1.0, 0, 0, 1), (14, 0.1, 50, 0.0, 40, 0.0, 0, 0, 1), (40, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (20, 0.0, 2, 1.0, 35, 0.0, 0, 0, 1),
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 1, 1.0, 0, 0, 0), (15, 0.9, 3, 1.0, 12, 0.8, 0, 0, 0), (30, 0.7, 10, 1.0, 9, 1.0, 0, 0, 0),
    (2, 1.0, 3, 1.0, 50, 0.0, 0, 0, 0), (1, 1.0, 60, 0.0, 0, 0.0, 0, 0, 0), (2, 1.0, 0, 0.0, 200, 0.0, 0, 0, 0), (3, 0.9, 35, 0.1, 2, 1.0, 0, 0, 0), (12, 1.0, 40, 0.0, 60, 0.0, 0, 0, 0),
    # short blocks next to text: headings, then short paragraphs, then lines between other short lines
    (2, 0.0, 1, 1.0, 60, 0.0, 0, 0, 1), (5, 0.0, 2, 1.0, 35, 0.1, 0, 0, 1), (9, 0.0, 12, 1.0, 80, 0.0, 0, 0, 1), (1, 0.0, 0, 0.0, 70, 0.0, 0, 0, 1), (8, 0.0, 0, 0.0, 25, 0.0, 0, 0, 1), (3, 0.0, 2, 0.0, 40, 0.0, 0, 0, 1),
    (4, 0.0, 70, 0.0, 90, 0.1, 0, 0, 1), (1, 0.0, 40, 0.0, 55, 0.0, 0, 0, 1), (12, 0.1, 30, 0.0, 45, 0.0, 0, 0, 1), (3, 0.0, 50, 0.0, 4, 0.0, 0, 0, 1), (6, 0.0, 45, 0.0, 2, 1.0, 0, 0, 1), (2, 0.0, 35, 0.1, 0, 0.0, 0, 0, 1), (10, 0.0, 20, 0.0, 8, 1.0, 0, 0, 1),
    (4, 0.0, 3, 0.0, 5, 0.0, 0, 0, 1), (1, 0.0, 2, 0.0, 1, 0.0, 0, 0, 1), (7, 0.0, 6, 0.0, 9, 0.0, 0, 0, 1), (2, 0.0, 9, 0.0, 3, 0.0, 0, 0, 1), (10, 0.0, 1, 0.0, 2, 0.0, 0, 0, 1), (5, 0.0, 12, 0.0, 11, 0.0, 0, 0, 1),
    # short blocks among links or alone
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0), (1, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0), (7, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0), (2, 0.0, 12, 1.0, 11, 1.0, 0, 0, 0), (9, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0), (3, 0.0, 25, 1.0, 30, 1.0, 0, 0, 0), (4, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0), (8, 0.0, 9, 1.0, 0, 0.0, 0, 0, 0),
    # links beside or inside text
    (4, 1.0, 50, 0.0, 45, 0.0, 0, 0, 0), (8, 1.0, 5, 0.0, 6, 0.0, 0, 0, 0), (20, 1.0, 60, 0.0, 3, 1.0, 0, 0, 0), (1, 1.0, 3, 0.0, 4, 0.0, 0, 0, 0), (25, 0.8, 40, 0.0, 50, 0.0, 0, 0, 0), (6, 0.9, 70, 0.0, 2, 0.0, 0, 0, 0),
    (30, 0.4, 3, 1.0, 4, 1.0, 0, 0, 1), (22, 0.0, 2, 1.0, 2, 1.0, 0, 0, 1), (16, 0.0, 0, 0.0, 1, 1.0, 0, 0, 1),
    (14, 0.0, 2, 1.0, 2, 1.0, 0, 0, 1), (14, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (20, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (14, 0.0, 2, 1.0, 0, 0.0, 0, 0, 1), (14, 0.0, 0, 0.0, 3, 1.0, 0, 0, 1),
    (4, 0.0, 2, 1.0, 16, 0.0, 0, 0, 1), (6, 0.0, 3, 1.0, 20, 0.1, 0, 0, 1), (4, 0.0, 0, 0.0, 15, 0.0, 0, 0, 1), (2, 0.0, 0, 0.0, 5, 0.0, 0, 0, 0), (3, 0.0, 3, 1.0, 4, 0.0, 0, 0, 0),
    # text at the end of a page, and short blocks there
    (40, 0.0, 3, 1.0, 0, 0.0, 0, 0, 1), (18, 0.2, 1, 1.0, 0, 0.0, 0, 0, 1), (90, 0.1, 12, 1.0, 0, 0.0, 0, 0, 1), (16, 0.0, 40, 0.0, 0, 0.0, 0, 0, 1), (1, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1), (9, 0.0, 25, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 4, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 1, 0.0, 0, 0.0, 0, 0, 1),
    (3, 0.0, 60, 0.0, 2, 1.0, 0, 0, 1), (1, 0.0, 30, 0.1, 4, 1.0, 0, 0, 1), (5, 0.0, 6, 0.0, 2, 1.0, 0, 0, 1), (9, 0.0, 5, 0.0, 1, 1.0, 0, 0, 1), (2, 0.0, 8, 0.0, 3, 1.0, 0, 0, 1),
    (9, 0.0, 20, 1.0, 25, 1.0, 0, 0, 0), (6, 0.0, 40, 1.0, 3, 1.0, 0, 0, 0),
    (12, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0), (5, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0), (12, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0), (2, 0.0, 30, 1.0, 0, 0.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (5, 0.2, 2, 1.0, 3, 0.5, 0, 0, 0), (3, 0.0, 0, 0.0, 4, 1.0, 0, 0, 0), (6, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0),
])
_PLAIN = LABELLED[(LABELLED[:, 6] == 0) & (LABELLED[:, 7] == 0)]
# in an article every block is main text but for links next to links; a doubtful name makes it as uncertain as outside of one
_LISTED = (_PLAIN[:, 1] > 0.5) & ((_PLAIN[:, 3] > 0.5) | (_PLAIN[:, 5] > 0.5))
LABELLED = np.vstack([LABELLED, *(np.column_stack([_PLAIN[:, :6], np.tile(marks, (len(_PLAIN), 1)), label]) for marks, label in (
    ((0, 1), ~_LISTED), ((1, 0), _PLAIN[:, 8]), ((1, 1), _PLAIN[:, 8]), ((2, 0), 0 * _LISTED), ((2, 1), 0 * _LISTED)))])


def grown_tree(rows: np.ndarray, depth: int = 8):
    """A decision tree as nested (feature, limit, at most, above); a leaf is True or False.

    Each node takes the split that leaves the fewest mixed pairs (Gini impurity), halfway between two values.
    """
    share = rows[:, -1].mean()
    best = (share * (1 - share) * len(rows), None, None)
    for feature in range(rows.shape[1] - 1) if depth else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = [rows[rows[:, feature] <= limit, -1], rows[rows[:, feature] > limit, -1]]
            best = min(best, (sum(x.mean() * (1 - x.mean()) * len(x) for x in sides), feature, limit), key=lambda b: b[0] + 1e-9 * (b[1] is not None))
    _, feature, limit = best
    if feature is None:
        return bool(share >= 0.5)
    below = rows[:, feature] <= limit
    return feature, limit, grown_tree(rows[below], depth - 1), grown_tree(rows[~below], depth - 1)


def decided(tree, values) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if values[feature] <= limit else high
    return tree


def opened_frames(outer: list[int], fixed: list[bool], words: list[int], articles: list[int]) -> set[int]:
    """The marked elements that hold the page's text instead of surrounding it, such as a form around the whole page.

    Lists go by element, and 0 is the page: the marked element around it, whether it always surrounds, its unlinked words
    and its blocks in articles (both without those of marked elements inside).  An element is opened if the text outside is short against its own.
    """
    all_words, all_articles, inner = words[:], articles[:], [[] for _ in outer]
    for k in range(len(outer) - 1, 0, -1):
        if not fixed[k]:
            all_words[outer[k]] += all_words[k]
            all_articles[outer[k]] += all_articles[k]
            inner[outer[k]].append((not all_articles[k], -all_words[k], k))
    opened, seen, outside, waiting = {0}, articles[0], words[0], inner[0]
    heapq.heapify(waiting)
    while waiting:
        no_article, size, k = heapq.heappop(waiting)
        if outside < -size * (SEEN_ARTICLE if seen else NO_ARTICLE if no_article else ONLY_ARTICLE):
            opened.add(k)
            seen, outside = seen + articles[k], outside + words[k]
            for each in inner[k]:
                heapq.heappush(waiting, each)
    return opened


def tag_end(page: str, at: int, quotes: dict[str, int]) -> int:
    """Where the tag that has its attributes from ``at`` on is over, or the end of the page.

    Only a quote that begins a value hides a ``>``.  ``quotes`` has the last place of each kind; a quote without a partner is an ordinary sign.
    """
    while found := VALUE.search(page, at):
        at, last = found.end(), page[found.end() - 1]
        if last == ">":
            return at
        if last in quotes and len(found[0].strip("= \t\r\n\f")) == 1 and at <= quotes[last]:
            at = page.index(last, at) + 1
    return len(page)


def frame_mark(attributes: str) -> tuple[int, set[str]]:
    """How clearly an element's names say that it surrounds an article (0 to 2), and the words that do."""
    level, marks = 0, set()
    for value in NAMES.findall(attributes):
        for name in "".join(value).split():
            words = {w for w in re.split(r"[^a-z]+", CAPITAL.sub(" ", name).lower()) if w}
            if words & FRAME_WORDS:
                marks |= words & FRAME_WORDS
                level = max(level, 2 if words <= FRAME_WORDS | PLACE_WORDS else 1)
    return level, marks


def text_blocks(page: str) -> list[tuple[str, float, int, bool, bool]]:
    """The page's text blocks in order: text, link density, how clearly they are in a surrounding element, inside an article, and whether that element is a header."""
    pieces: list[tuple] = []  # text and whether it is linked, or None, marked element and number of articles at the end of a block
    # open elements: tag, marked element and number of articles around it; for hidden ones also the number of pieces, links and muted before it
    stack: list[tuple] = []
    frame = bodies = links = 0
    muted = False
    outer, fixed, headers, clear = [0], [False], [False], [0]  # by marked element; 0 is the page
    quotes, open_tags = {q: page.rfind(q) for q in "\"'"}, Counter()

    def take(text):
        if text and not muted:
            pieces.append((html.unescape(text), links))

    at = 0
    while found := TOKENS.search(page, at):
        take(page[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        named, at = at, tag_end(page, at, quotes)
        attributes = page[named : at - 1]
        if tag in RAW:
            if not found["end"] and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in HIDDEN and not found["end"]:
            if not attributes.endswith("/"):
                stack.append((tag, frame, bodies, len(pieces), links, muted))
                open_tags[tag] += 1
                muted = True
            continue
        if tag == "a":
            links = 0 if found["end"] else 1
        if tag in FLOW and not found["end"]:
            muted = False
        if tag not in INLINE and tag not in HIDDEN:
            pieces.append((None, frame, bodies))
        elif tag == "br":
            take(" ")
        if tag in VOID:
            continue
        if not found["end"]:
            level, marks = frame_mark(attributes) if tag not in ("main", "body", "html") else (0, set())
            header = not bodies and (tag == "header" or "header" in marks) and marks <= {"header"} and tag != "article"
            inside = tag in FRAME_TAGS or header or bool(marks - {"header"}) and (tag != "article" or level == 2)
            if tag in BODY_TAGS or inside or tag not in INLINE and tag not in ("p", "li"):
                stack.append((tag, frame, bodies))
                open_tags[tag] += 1
                if inside:
                    clear.append(2 if tag in FRAME_TAGS or header else level)
                    outer.append(frame)
                    fixed.append(tag in FRAME_TAGS - {"form"})
                    headers.append(header)
                    frame = len(outer) - 1
                if tag in BODY_TAGS:
                    bodies += 1
                elif tag in HEADINGS and headers[frame]:
                    frame = outer[frame]
        elif open_tags[tag]:
            while True:
                last, frame, bodies, *hidden = stack.pop()
                open_tags[last] -= 1
                if hidden:
                    start, links, muted = hidden
                if last == tag:
                    break
            if tag in HIDDEN:
                del pieces[start:]
    take(page[at:])
    pieces.append((None, frame, bodies))

    words, articles = [0] * len(outer), [0] * len(outer)
    blocks, parts, sizes = [], [], [0, 0]  # sizes: unlinked and linked words
    for text, *about in pieces:
        if text is not None:
            parts.append(text)
            sizes[about[0]] += len(text.split())
            continue
        if text := " ".join("".join(parts).split()):
            blocks.append((text, sizes[1] / max(1, sum(sizes)), *about))
            words[about[0]] += sizes[0]
            articles[about[0]] += about[1] > 0
        parts, sizes = [], [0, 0]
    opened = opened_frames(outer, fixed, words, articles)
    for k in range(len(outer)):  # elements come after the one around them
        clear[k] = 0 if k in opened else max(clear[k], clear[outer[k]])
    return [(text, density, clear[frame], body > 0, headers[frame] and frame not in opened) for text, density, frame, body in blocks]


def main_text(page: str, tree) -> str:
    blocks = text_blocks(page)
    sizes = [(len(text.split()), links) for text, links, *_ in blocks]
    after = [(0, 0.0)]  # of each block from the last on; a title's next block is the one after its byline
    for size, (*_, header) in zip(reversed(sizes), reversed(blocks)):
        after.append(after[-1] if header else size)
    return "\n".join(text for (text, _, frame, body, _), size, before, then in zip(blocks, sizes, [(0, 0.0), *sizes], reversed(after[:-1]))
                     if decided(tree, (*size, *before, *then, frame, body)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    Blocks stand on a line each, with character references decoded and white space as one space.  A null or
    empty page, or one without main text, gives an empty text.  Repeated rows stay; other columns are left out.
    """
    tree = grown_tree(LABELLED)

    def extract(batches):
        for batch in (part for whole in batches for part in slices(whole, "html")):
            texts = [main_text(page, tree) for page in batch.column(1).fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    key = F.struct(F.col("page_id").cast("long").alias("page_id"), "url")
    found = pages.select(key.alias("key"), "html").mapInArrow(extract, "key struct<page_id: long, url: string>, text string")
    return found.select("key.page_id", "key.url", "text", F.length("text").cast("long").alias("n_chars"))
