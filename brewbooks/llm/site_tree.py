"""Main text of web pages by the site's style tree.

The pages of a host are merged into one tree of styled branches. A branch that looks the same and says
the same on page after page carries little information, and so does one that only links elsewhere: such
branches are removed from each page. What a page's own markup says of a branch (an article, a menu, an
advert) is a further sign, for branches that differ from page to page and for sites of few pages.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch
from brewbooks.llm.texts import slices

#: Elements inside a line of text; all others start and end blocks.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_NEVER = _RAW | frozenset("head noscript template svg math canvas object audio video button select dialog nav footer aside menu".split())
_MAIN = frozenset(["article", "main"])
#: Elements that an opening tag of the same row ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are weighed as branches of the style tree.
_BRANCHES = frozenset("div section ul ol dl table header article main nav footer aside form figure details".split())
#: Names, in classes, ids and roles, of what is not the article.
_OTHER = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer masthead menu nav navbar navigation newsletter notice popup promo promoted related respond share sharing sidebar "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where such a part stands, not what it is: "site-footer", "ad_slot".
_PLACE = frozenset("area bar block bottom box container inner left links list main page posts right section site slot top unit wrap wrapper".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass(eq=False, slots=True)
class Branch:
    """An element; the blocks of text from `first` to before `last` stand in it."""

    tag: str
    names: str
    parent: Branch | None
    first: int
    last: int = 0
    place: int = 0
    children: list[str] = field(default_factory=list)
    alike: Counter = field(default_factory=Counter)
    path: int = 0


@dataclass
class Page:
    branches: list[Branch] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def size(self, branch: Branch, kept: bytearray) -> int:
        return sum(len(self.blocks[i]) for i in range(branch.first, branch.last) if kept[i])


def parse(html: str) -> Page:
    """The page's elements in page order, its blocks of text, and how many characters of each are links."""
    page = Page()
    at = top = Branch("", "", None, 0)
    line: list[str] = []
    position = linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(line)).split()) if line else ""
        line.clear()
        if text:
            page.blocks.append(text)
            page.linked.append(min(linked, len(text)))
        linked = 0

    def leave(to: Branch) -> Branch:
        left = at
        while left is not to:
            left.last = len(page.blocks)
            left = left.parent
        return to

    while True:
        token = _TOKEN.search(html, position)
        text = html[position : token.start() if token else len(html)]
        if text:
            line.append(text)
            linked += len(text) if in_link else 0
        if not token:
            end_block()
            leave(top)
            return page
        position = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                line.append(" ")
            elif tag == "a":
                in_link = not token[1]
            continue
        end_block()
        if token[1]:
            found = at
            while found is not top and found.tag != tag:
                found = found.parent
            if found is not top:
                at, in_link = leave(found.parent), False
            continue
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, position)
            position = close.start() if close else len(html)
        while at.tag == "p" or at.tag in _ENDS.get(tag, ()):
            at = leave(at.parent)
        at.children.append(tag)
        if tag not in _VOID and tag not in _RAW:
            names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(token[3])))).lower() if token[3] else ""
            at.alike[tag, names] += 1
            at = Branch(tag, names, at, len(page.blocks), place=at.alike[tag, names])
            page.branches.append(at)


def _find_paths(page: Page) -> None:
    """Gives each element its place in the site's tree: tags, names and positions among equal siblings, from the top."""
    for b in page.branches:
        b.path = xxhash.xxh3_64_intdigest(f"{b.parent.path} {b.tag} {b.place}/{b.parent.alike[b.tag, b.names]} {b.names}") >> 1


def _named_other(branch: Branch) -> bool:
    """Whether a whole name says that this isn't the article: "ad" and "ad-slot" do, "ad-free" doesn't."""
    if not branch.names or branch.tag in ("html", "body"):
        return False
    names = (set(re.split(r"[-_]+", name)) for name in branch.names.split())
    return any(words & _OTHER and words <= _OTHER | _PLACE for words in names)


def _kept(page: Page, low: frozenset[int] = frozenset()) -> bytearray:
    """A 1 for each block of the page's main text. `low` holds the paths of unimportant branches."""

    def without(kept: bytearray, branches: list[Branch]) -> bytearray:
        kept = kept[:]
        for b in branches:
            kept[b.first : b.last] = bytes(b.last - b.first)
        return kept

    filled = [b for b in page.branches if b.last > b.first]
    articles = [b for b in filled if b.tag in _MAIN]
    other = [b for b in filled if b.tag not in _MAIN and (b.tag in _NEVER or _named_other(b))]
    kept = without(bytearray(b"\1") * len(page.blocks), other)
    # an article's own name counts only beside another article: comments and adverts can be articles too
    rest = without(kept, [b for b in articles if _named_other(b)])
    if any(any(rest[b.first : b.last]) for b in articles):
        kept = rest
    around = [b for b in articles if any(kept[b.first : b.last])]
    if not around and not any(kept):
        # such as a menu that is never closed
        around, kept = articles, bytearray(b"\1") * len(page.blocks)
        kept = without(kept, [b for b in other if any(a.first <= b.first and b.last <= a.last and b.last - b.first < a.last - a.first for a in articles)])
    if around:
        outside = without(bytearray(b"\1") * len(page.blocks), around)
        kept = bytearray(k & ~o & 1 for k, o in zip(kept, outside, strict=True))
    else:
        kept = without(kept, [b for b in filled if b.tag == "header"])
    weak = [b for b in filled if b.path in low and b.tag not in _MAIN]
    if weak and around:
        # what holds most of an article is no addition to it
        total = sum(len(t) for t, k in zip(page.blocks, kept, strict=True) if k)
        weak = [b for b in weak if 2 * page.size(b, kept) < total]
    kept = without(kept, weak)
    forms = [b for b in filled if b.tag == "form"]
    if forms:
        total = sum(len(t) for t, k in zip(page.blocks, kept, strict=True) if k)
        kept = without(kept, [b for b in forms if 2 * page.size(b, kept) < total])
    return kept


def main_text(html: str | None, low: frozenset[int] = frozenset()) -> str:
    """The text of the page's article, a line per block. `low` holds the paths of unimportant branches."""
    page = parse(html or "")
    if low:
        _find_paths(page)
    return "\n".join(text for text, k in zip(page.blocks, _kept(page, low), strict=True) if k)


_PRIME = (1 << 61) - 1
#: Characters from which a block without an article around it is taken for a story.
_STORY = 200


def _page_styles(html: str) -> Iterator[tuple]:
    """(story, path, style, said, linked) for each branch that holds text.

    The story is the longest block of what the markup leaves as main text. Near copies of a page share it.
    Where no article is marked, a block shorter than `_STORY` may as well be a notice, and all the text counts.
    """
    page = parse(html)
    _find_paths(page)
    kept = _kept(page)
    story = max((t for t, k in zip(page.blocks, kept, strict=True) if k), key=len, default="")
    if len(story) < _STORY and not any(b.tag in _MAIN for b in page.branches):
        story = "\n".join(page.blocks)
    digest = lambda text: xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1
    # running sums tell the hash and size of any run of blocks without reading it again
    hashes = list(accumulate(map(digest, page.blocks), lambda h, d: (h * 1_000_003 + d) % _PRIME, initial=0))
    sizes = list(accumulate(map(len, page.blocks), initial=0))
    links = list(accumulate(page.linked, initial=0))
    without_links = 0
    for b in page.branches:
        if b.tag in _MAIN:
            without_links = max(without_links, b.last)
        if b.tag in _BRANCHES and b.last > b.first:
            said = (hashes[b.last] - hashes[b.first] * pow(1_000_003, b.last - b.first, _PRIME)) % _PRIME
            # lists of links inside an article belong to it
            linked = 0.0 if b.first < without_links else (links[b.last] - links[b.first]) / (sizes[b.last] - sizes[b.first])
            yield digest(story), b.path, digest(" ".join(b.children)), said, linked


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["site", "story", "path", "style", "said", "linked"]
    types = [pa.string(), *[pa.int64()] * 4, pa.float64()]
    for batch in batches:
        for part in slices([batch], "html", 8 << 20, 500):
            pages = zip(part.column("site").to_pylist(), part.column("html").to_pylist(), strict=True)
            rows = {(site, *row) for site, html in pages for row in _page_styles(html or "")}
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def unimportant_branches(pages: DataFrame, *, least: float = 0.2, pages_at_least: int = 5) -> DataFrame:
    """(site, paths): the branches of each site's merged tree whose importance is below `least`.

    With H the entropy of a branch's forms over the pages that have it, as a share of the entropy if all
    differed, importance is ``(1 - (1 - H(child elements)) * (1 - H(text))) * (1 - L)``, where L is the mean
    share of links in its text. Near copies of a page count once, so that a story told often stays
    important, and so does a branch found on fewer than `pages_at_least` different pages.
    """
    seen = (
        pages.select("site", "html")
        .mapInArrow(_styles, "site string, story long, path long, style long, said long, linked double")
        .groupBy("site", "path", "story")
        .agg(F.min(F.struct("style", "said", "linked")).alias("form"))
        .select("site", "path", "form.*")
    )

    def spread(form: str) -> DataFrame:
        counts = seen.groupBy("site", "path", form).agg(F.count("*").alias("n"), F.sum("linked").alias("linked"))
        return counts.groupBy("site", "path").agg(
            F.sum("n").alias("n_pages"),
            F.expr("1 - sum(n * ln(n)) / sum(n) / nullif(ln(sum(n)), 0)").alias(form),
            F.expr("sum(linked) / sum(n)").alias("linked"),
        )

    both = spread("style").join(spread("said").drop("n_pages", "linked"), ["site", "path"])
    return (
        both.where(f"n_pages >= {pages_at_least} AND (1 - (1 - style) * (1 - said)) * (1 - linked) < {least}")
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html", 8 << 20, 500):
        pages = zip(part.column("html").to_pylist(), part.column("paths").to_pylist(), strict=True)
        texts = [main_text(html, frozenset(paths or ())) for html, paths in pages]
        yield part.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


#: Tasks that share the pages of one site.
_SHARES = 16


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of `pages` (page_id, url, html); other columns are ignored.

    The text is the article's: blocks in page order, a line each, white space inside a block made one
    space and character references decoded. Pages without an article or main element give all that is
    neither named as something else nor unimportant for the site. An article named as something else
    (an advert, a comment) goes only if another one is left, and a form only if it holds less than half
    of the text. A page's site is its URL's host; pages without one share a site. Null or empty html gives
    an empty text; repeated rows stay.
    """
    scratch = Scratch(pages.sparkSession, "site-tree")
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("site"))
    # written first, so that Spark knows its size when it picks the join
    low = scratch.table(unimportant_branches(rows), "unimportant").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return (
        rows.withColumn("share", F.expr(f"int(pmod(xxhash64(page_id, url), {_SHARES}))"))
        .join(low, ["site", "share"], "left")
        .select("page_id", "url", "html", "paths")
        .mapInArrow(_texts, f"page_id {types['page_id']}, url {types['url']}, text string")
    )
