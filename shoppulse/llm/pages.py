"""Main text of web pages, without what belongs to the site rather than the article.

Two things are left out. Elements that say what they are: navigation, headers, footers,
sidebars, forms, scripts, adverts, notices, reader comments. And site templates: blocks
whose markup and text recur in different articles of one host. For these, the subtrees of
every page are hashed and the articles of each host that come with a subtree are counted in
Spark. Copies of an article count once, so its own parts are not taken for templates. Boxes
such as lists and sections are templates if a fixed number of articles have them in the same
place, whatever the size of the host; smaller blocks such as paragraphs only if most of its
articles have them, so a passage or a table that a few articles share stays.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrow import with_columns
from shoppulse.session import checkpoint_root

# A box is a template of its host if at least so many different articles have it in the same place.
TEMPLATE_ARTICLES = 8
# A div without blocks inside and with more characters than this is a paragraph, not a box.
PARAGRAPH_CHARS = 60
# A smaller block must also stand in more than this share of the host's different articles.
BLOCK_SHARE = 0.5
# A box with more than this share of a page's main text is the article itself, on however many pages.
ARTICLE_SHARE = 0.5
# Templates found on pages have some 16 bytes each; up to this many are broadcast.
BROADCAST_TEMPLATES = 500_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split()
)
BOXES = frozenset("center details div dl figure ol section table ul".split())
DROPPED = frozenset(
    "applet aside audio button canvas dialog footer form head iframe map menu nav noscript object script select style svg template textarea video".split()
)
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Outside articles, parts of class names and ids, as in "site-footer" or "cookie_notice".
DROPPED_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification overlay
    pagination popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar""".split()
)
# Inside articles only these whole names: ids there are often made from headings, as in "related-work".
DROPPED_IN_ARTICLES = frozenset(
    """ad ads advert adverts advertisement ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle
    comment comment-body comments comment-form comment-list comment-section comments-area comments-section reader-comments user-comments disqus-thread respond
    cookie-banner cookie-bar cookie-consent cookie-notice consent-banner gdpr-banner gdpr-notice
    share-bar share-buttons share-links sharing-buttons social-buttons social-links social-share social-sharing sharedaddy
    related-articles related-links related-posts related-stories newsletter-box newsletter-form newsletter-signup
    signup-form subscribe-box subscribe-form subscription-form breadcrumb breadcrumbs navbar pagination post-navigation
    promo-box sidebar site-footer site-header""".split()
)
# Names of an article that is a reader's comment on another one.
COMMENT = re.compile(r"(?:(?:reader|user|blog|post)-)?(?:comment|reply)(?:-(?:body|content|entry|item|text|wrapper|\d+))?")
# Different names remembered with what they say.
KNOWN_NAMES = 10_000
# First parts with which a name only says what the page has or is about.
ABOUT_OTHERS = frozenset("category has hide no show tag with without".split())
# A start tag on the left ends an open element on the right, up to the enclosing container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())


class Element:
    __slots__ = ("tag", "names", "dropped", "by_name", "children")

    def __init__(self, tag: str, names: str = "", dropped: bool = False, by_name: bool = False):
        self.tag, self.names, self.dropped, self.by_name, self.children = tag, names, dropped or by_name, by_name and not dropped, []


_known: dict[tuple[str, bool], bool] = {}


def _says_dropped(names: str, in_article: bool) -> bool:
    """Whether a class or id names something beside the article."""
    said = _known.get((names, in_article))
    if said is None:
        if len(_known) >= KNOWN_NAMES:
            _known.clear()
        said = _known[names, in_article] = _names_other_parts(names, in_article)
    return said


def _is_comment(names: str) -> bool:
    return any(COMMENT.fullmatch(name) for name in names.lower().replace("_", "-").split())


def _names_other_parts(names: str, in_article: bool) -> bool:
    found = names.lower().replace("_", "-").split()
    if in_article:
        return not DROPPED_IN_ARTICLES.isdisjoint(found)
    parts = [re.split("-+", name) for name in found]
    return any(name[0] not in ABOUT_OTHERS and not DROPPED_NAMES.isdisjoint(name) for name in parts)


class _Tree(HTMLParser):
    """Builds elements from any markup: missing end tags are implied, stray ones ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]
        self.open_articles = 0
        # Elements dropped by name around articles, and around those that are named as comments.
        self.frames: dict[Element, None] = {}
        self.comment_frames: dict[Element, None] = {}
        self.comments: list[Element] = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_open({"p"} | CLOSES.get(tag, set()))
        elif tag in CLOSES:
            self._end_open(CLOSES[tag])
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        names = f"{given.get('class', '')} {given.get('id', '')}".strip()
        in_article = self.open_articles > 0
        dropped = (
            tag in DROPPED
            or (tag == "header" and not in_article)
            or "hidden" in given
            or given.get("role", "").lower() in DROPPED_ROLES
        )
        comment = tag == "article" and _is_comment(names)
        if tag in ("article", "main"):
            frames = self.comment_frames if comment else self.frames
            frames |= dict.fromkeys(e for e in self.open if e.by_name)
        by_name = bool(names) and tag not in ("html", "body", "main", "article") and _says_dropped(names, in_article)
        element = Element(tag, names, dropped, by_name)
        self.open[-1].children.append(element)
        if comment:
            self.comments.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.open_articles += tag == "article"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._close(i)
                return
            # An inline end tag does not reach outside its block, nor any but a container's outside a container.
            if (tag in INLINE and self.open[i].tag not in INLINE) or (tag not in CONTAINERS and self.open[i].tag in CONTAINERS):
                return

    def _close(self, first):
        self.open_articles -= sum(e.tag == "article" for e in self.open[first:])
        del self.open[first:]

    def _end_open(self, tags):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self._close(i)
                return
            if self.open[i].tag in CONTAINERS:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _text_length(root: Element) -> int:
    """Length of the text below ``root``, with what is dropped by name only."""
    length, stack = 0, [root]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, str):
                length += len(child.strip())
            elif not child.dropped or child.by_name:
                stack.append(child)
    return length


def parse(html: str | None) -> Element:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _show_frames(tree.root, tree.frames)
    if tree.comments:
        _judge_comments(tree)
    return tree.root


def _show_frames(root: Element, frames: dict[Element, None]) -> None:
    """An element around an article and most of the page's text is its frame, as in "sidebar-left"."""
    most = ARTICLE_SHARE * _text_length(root) if frames else 0
    for frame in frames:
        if frame.by_name and _text_length(frame) > most:
            frame.dropped = frame.by_name = False


def _judge_comments(tree: _Tree) -> None:
    """Articles named as comments go, unless the page has no other article, nor text beside them in its main part."""
    for comment in tree.comments:
        comment.dropped = True
    if not any(e.tag in ("article", "main") and _text([e]) for e in walk(tree.root)):
        for comment in tree.comments:
            comment.dropped = False
        if not _text([tree.root]):
            _show_frames(tree.root, tree.comment_frames)


def walk(root: Element):
    """Elements that are not dropped, parents first, in page order."""
    stack = [root]
    while stack:
        element = stack.pop()
        if not element.dropped:
            yield element
            stack += [c for c in reversed(element.children) if not isinstance(c, str)]


def subtrees(root: Element) -> dict[int, tuple[int, int]]:
    """id of every element: hash of its markup and text, and the length of its text."""
    made: dict[int, tuple[int, int]] = {}
    stack = [(root, False)]
    while stack:
        element, ready = stack.pop()
        if not ready:
            stack.append((element, True))
            stack += [(c, False) for c in element.children if not isinstance(c, str)]
            continue
        digest, length = xxhash.xxh64(f"{element.tag} {element.names}"), 0
        for child in element.children:
            if isinstance(child, str):
                text = " ".join(child.split())
                digest.update(f"\x00{text}")
                length += len(text)
            else:
                inner, size = made[id(child)]
                digest.update(inner.to_bytes(8, "little", signed=True))
                length += size
        made[id(element)] = (digest.intdigest() - (1 << 63), length)
    return made


def main_parts(root: Element) -> list[Element]:
    """The page's articles; without one its main elements; without these the whole page."""
    for tag in ("article", "main"):
        found, inside = [], set()
        for element in walk(root):
            if element.tag == tag and id(element) not in inside:
                found.append(element)
                inside.update(id(e) for e in walk(element))
        if found:
            return found
    return [root]


def _text(parts: list[Element]) -> str:
    """Text of elements without what is dropped: a line for each block."""
    blocks: list[list[str]] = [[]]
    for part in parts:
        stack: list = [part]
        while stack:
            item = stack.pop()
            if item is None:
                blocks.append([])
            elif isinstance(item, str):
                blocks[-1].append(item)
            elif not item.dropped:
                if item.tag in ("br", "td", "th"):
                    blocks[-1].append(" ")
                ends = [] if item.tag in INLINE else [None]
                stack += ends + item.children[::-1] + ends
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def _blocks(parts: list[Element]):
    """Elements of the main text that fill lines of their own: blocks, and inline elements between blocks."""
    for part in parts:
        for element in walk(part):
            if element.tag not in INLINE:
                if element is not part:
                    yield element
                inside = [c for c in element.children if not isinstance(c, str) or c.strip()]
                for i, child in enumerate(inside):
                    if isinstance(child, str) or child.dropped or child.tag not in INLINE or child.tag in ("td", "th"):
                        continue
                    if all(not isinstance(c, str) and c.tag not in INLINE for c in inside[max(i - 1, 0) : i] + inside[i + 1 : i + 2]):
                        yield child


def _boxes(root: Element, hashes: dict[int, tuple[int, int]]) -> set[tuple[int, int]]:
    """Hash and place of the boxes anywhere on the page, also in what is dropped, as other pages may have them in their text.

    A box has two places among its neighbours: counted from the first (0, 1, ...) and from the last (-1, -2, ...).
    """
    found, stack = set(), [root]
    while stack:
        inside = [c for c in stack.pop().children if not isinstance(c, str)]
        for place, element in enumerate(inside):
            digest, length = hashes[id(element)]
            if element.tag in BOXES and length:
                paragraph = element.tag == "div" and length > PARAGRAPH_CHARS and all(isinstance(c, str) or c.tag in INLINE for c in element.children)
                if not paragraph:
                    found |= {(digest, place), (digest, place - len(inside))}
        stack += inside
    return found


def page_hashes(html: str | None) -> tuple[int, list[tuple[int, int]], list[int]]:
    """Hash of a page's main text, those of the boxes on the page with their places, and those of all blocks in that text, each once."""
    root = parse(html)
    hashes = subtrees(root)
    parts = main_parts(root)
    article = xxhash.xxh64_intdigest(_text(parts)) - (1 << 63)
    return article, list(_boxes(root, hashes)), list({hashes[id(e)][0] for e in _blocks(parts) if hashes[id(e)][1]})


def main_text(html: str | None, templates: frozenset[int] | set[int] = frozenset()) -> str:
    """Main text: a line for each block, without blocks whose hash is in ``templates``."""
    root = parse(html)
    parts = main_parts(root)
    if templates:
        hashes = subtrees(root)
        most = ARTICLE_SHARE * sum(hashes[id(p)][1] for p in parts)
        for element in list(_blocks(parts)):
            digest, length = hashes[id(element)]
            if digest in templates and length <= most:
                element.dropped = True
    return _text(parts)


def host(url: str = "url") -> Column:
    """Host name of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def page_templates(pages: DataFrame, min_articles: int = TEMPLATE_ARTICLES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """(host, page, templates): hashes of the site templates on each page that has any. ``page`` is the hash of its markup."""

    def hashes(html):
        return list(zip(*map(page_hashes, html))) or [[], [], []]

    known = pages.select(host().alias("host"), F.xxhash64("html").alias("page"), "html").where("host <> ''")
    parsed = with_columns(known, ["host", "page"], ["html"], hashes, "article long, boxes array<struct<block: long, place: int>>, blocks array<long>").checkpoint()

    def often(found, *keys):
        counts = found.groupBy("host", *keys).agg(F.count_distinct("article").alias("articles"))
        return counts.where(F.col("articles") >= min_articles)

    sizes = parsed.groupBy("host").agg(F.count_distinct("article").alias("all_articles"))
    blocks = often(parsed.select("host", "article", F.explode("blocks").alias("block")), "block")
    small = blocks.join(sizes, "host").where(F.col("articles") > block_share * F.col("all_articles"))
    boxes = often(parsed.select("host", "article", F.inline("boxes")), "block", "place")
    templates = boxes.select("host", "block").union(small.select("host", "block")).distinct()
    return (
        parsed.select("host", "page", F.explode("blocks").alias("block"))
        .join(templates, ["host", "block"])
        .groupBy("host", "page")
        .agg(F.collect_set("block").alias("templates"))
    )


def extract_pages(pages: DataFrame, min_articles: int = TEMPLATE_ARTICLES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """One row per page: page_id, url and text, the main text of the whole page.

    Blocks are joined by a line feed; character references are decoded and white space in a
    block becomes one space. A null or empty page has an empty text. Pages without a host
    have no site templates. Repeated rows each give a row; other columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    templates = page_templates(pages, min_articles, block_share).checkpoint()
    total = templates.agg(F.sum(F.size("templates"))).first()[0] or 0
    if total <= BROADCAST_TEMPLATES:
        templates = F.broadcast(templates)
    known = pages.select("page_id", "url", "html", host().alias("host"), F.xxhash64("html").alias("page")).join(templates, ["host", "page"], "left")
    return with_columns(
        known, ["page_id", "url"], ["html", "templates"], lambda html, found: [[main_text(h, set(t or ())) for h, t in zip(html, found)]], "text string"
    )
