"""Extract the main text of web pages through the template that the pages of a host share.

Tokens are element paths and text runs. Tokens that stand equally often on every page of a
host form an equivalence class. An element of its parent's class belongs to the same frame;
other elements form classes that are nested in the parent's slot. The story lies in the
deepest frame element that holds most of the free text, and what the template leaves open
there is the text of a page. Article and main elements are hints: they end the search, and
where the slot is wider than a page's article, they narrow it.

Vectors are compared by additive fingerprints, so that tasks sum up their pages first and
a host with a third of all pages costs one row per token and task. Only tokens on more than
half of a host's pages are collected for its template, which bounds it by the size of a page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace, send_if_small

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|title|iframe|xmp)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an equal sibling ends.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Elements that hold no part of an article.
ASIDE = frozenset("head nav aside footer form button select datalist dialog menu object canvas audio video".split())
#: Words in class, id or role that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion sidebar nav navbar navigation"
    " menu footer breadcrumb breadcrumbs cookie cookies consent gdpr notice banner alert comment comments disqus"
    " replies respond share sharing social related newsletter subscribe signup popup modal widget toolbar search"
    " complementary contentinfo".split()
)
#: The same, outside articles only: an article may have a header with its title.
HEADER_WORDS = frozenset("header masthead".split())
#: Words that may also describe the layout of a wrapper around the article.
LAYOUT_WORDS = HEADER_WORDS | frozenset("ad ads sidebar nav navbar navigation menu footer toolbar search".split())
OUTER_WORDS = ASIDE_WORDS | HEADER_WORDS
#: Elements that may hold a whole story; others are parts of one.
CONTAINERS = frozenset("html body main article section div center form table tbody tr td".split())
#: Elements that may be a menu.
MENUS = frozenset("div section center ul ol dl table".split())
#: Deeper elements count as text of the element at this depth, as in pages that never close a tag.
DEEPEST = 200
LINK = re.compile(r"/a(?:[./]|\Z)")
#: An unquoted value that ends in a slash, which does not close the element.
SLASH_VALUE = re.compile(r"=[^\s\"'>]*/\Z")
NUMBER = re.compile(r"\d{3,}")
#: Words of parts that readers write, which are never the story.
READER_WORDS = frozenset("comment comments disqus replies respond".split())
#: Names such as "has-banner" tell what else is on the page, not what the element is.
MENTIONS = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")


def _wrappers(runs: list[tuple[str, tuple[int, ...], bool, str]], possible: set[int]) -> set[int]:
    """Marked elements that are set aside by mistake: they hold most of the page's text.

    Only text outside links and other marked elements counts, so that long menus are none.
    """
    found = set()
    while possible:
        sizes = Counter()
        for path, marked, _, text in runs:
            around = [one for one in marked if one not in found]
            if len(around) < 2 and not LINK.search(path):
                sizes[around[0] if around else None] += len(text.strip())
        best = max(possible, key=lambda one: sizes[one])
        if sizes[best] <= 3 * sizes[None]:
            break
        found.add(best)
        possible = possible - found
    return found


def _whole_articles(runs: list[tuple[str, tuple[int, ...], bool, str]], stories: set[int]) -> set[int]:
    """The marked element that is the story, on a page whose articles would all be set aside.

    It is the one of ``stories`` with the most text outside links and other marked elements,
    unless there is much text outside all of them.
    """
    sizes = Counter()
    for path, marked, article, text in runs:
        size = len(text.strip())
        if article and size and not marked:
            return set()
        if len(marked) < 2 and not LINK.search(path):
            sizes[marked[0] if marked else None] += size
    best = max(stories, key=lambda one: sizes[one], default=None)
    return {best} if best is not None and sizes[best] > 3 * sizes[None] else set()


def text_runs(html: str) -> tuple[list[tuple[str, bool, bool, str]], Counter[str]]:
    """Text runs of a page in order, and how often each element path opens.

    A run has its element path, whether it is set aside or in an article, and its text.
    Elements that are left open end with their parent. Text before which a block begins
    starts with a space. An element that holds most of the page's text is not set aside
    for being a form or for words that describe its layout.
    """
    runs, stack, gap = [], [("", "", (), False)], ""
    n_marked, possible, stories = 0, set(), set()
    opened = Counter([""])
    for match in TOKEN.finditer(html):
        _, closing, name, attributes = match.groups()
        if name is None:
            found = match[0]
            if found[0] != "<" or found == "<":
                _, path, aside, article = stack[-1]
                runs.append((path, aside, article, gap + unescape(found)))
                gap = ""
            continue
        name = name.lower()
        if name not in INLINE:
            gap = " "
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
        elif name not in VOID and (not attributes.endswith("/") or SLASH_VALUE.search(attributes)):
            if name in SIBLINGS:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                if at and stack[at][0] == name:
                    del stack[at:]
            _, path, aside, article = stack[-1]
            marks = " ".join("".join(found) for found in MARKS.findall(attributes)).lower() if attributes else ""
            words = set(re.split("[^a-z0-9]+", MENTIONS.sub(" ", marks))) if marks else ()
            found = ASIDE_WORDS.intersection(words) if article else OUTER_WORDS.intersection(words)
            fixed = name in ASIDE or (name == "header" and not article)
            if fixed or (found and name not in ("html", "body")):
                n_marked += 1
                aside = (*aside, n_marked)
                if not article and found <= LAYOUT_WORDS and (name == "form" or not fixed):
                    possible.add(n_marked)
                if (article or name in ("article", "main")) and not found & READER_WORDS:
                    stories.add(n_marked)
            if not article:
                article = name in ("article", "main") or marks == "main"
            # Long numbers in marks tell pages apart, not their parts.
            role = NUMBER.sub("0", marks).replace("/", "_")
            if len(stack) <= DEEPEST:
                path = f"{path}/{name}.{role}" if role else f"{path}/{name}"
                opened[path] += 1
            stack.append((name, path, aside, article))
    wrappers = _wrappers(runs, possible) | _whole_articles(runs, stories)
    return [(path, not wrappers.issuperset(aside), article, text) for path, aside, article, text in runs], opened


def _number(text: str) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _wrap(value: int) -> int:
    """A whole number modulo 2**64, signed."""
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def _text_token(path: str, text: str) -> str:
    """The token of a text run: its element path and a hash of its words."""
    return f"{path}/#{_number(' '.join(text.split()))}"


def page_tokens(html: str) -> dict[str, list[int]]:
    """Tokens of a page: how often each stands there, and its characters of free and linked text.

    Text that is set aside does not count. If the page has an article, other text counts as none.
    """
    runs, opened = text_runs(html)
    has_article = any(article and not aside and text.strip() for _, aside, article, text in runs)
    tokens = {path: [count, 0, 0] for path, count in opened.items()}
    for path, aside, article, text in runs:
        size = len(text.strip())
        if aside or not size:
            continue
        linked = bool(LINK.search(path))
        if not article:
            token = tokens.setdefault(_text_token(path, text), [0, 0, 0])
            token[0] += 1
            if not has_article:
                token[1 + linked] += size
        if article or not has_article:
            at = len(path)
            while at >= 0:
                if token := tokens.get(path[:at]):
                    token[1 + linked] += size
                at = path.rfind("/", 0, at) if at else -1
    return tokens


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of tokens, summed over the pages of a batch for each host."""
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for host, url, html in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            page = _number(f"{url}\n{html}") | 1
            for token, (count, free, linked) in page_tokens(html or "").items():
                total = seen.setdefault((host, token), [0, 0, 0, 0, 0])
                for at, value in enumerate((page * count, 1, count, free, linked)):
                    total[at] += value
        rows = [(*token, _wrap(total[0]), *total[1:]) for token, total in seen.items()]
        if rows:
            names = ["host", "token", "vector", "pages", "times", "free", "linked"]
            yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names)


def _without_copies(pages: DataFrame, work: Workspace) -> DataFrame:
    """One page of each distinct html of a host: copies are no evidence for a template."""
    key, page = F.xxhash64("html"), F.struct("page_id", "url")
    repeated = send_if_small(work.save(
        pages.groupBy("host", key.alias("key")).agg(F.count(F.lit(1)).alias("copies"), F.min(page).alias("first"))
        .where("copies > 1"), "repeated"))
    return (
        pages.withColumn("key", key).join(repeated, ["host", "key"], "left")
        .where(F.col("copies").isNull() | page.eqNullSafe(F.col("first"))).select(*pages.columns)
    )


def _element(path: str) -> tuple[str, str]:
    """Name and marks of the last element of a path."""
    name, _, marks = path.rpartition("/")[2].partition(".")
    return name, marks


def nest_classes(tokens: list[dict]) -> dict:
    """Nest the equivalence classes of a host's frequent tokens: ``story, closed, fixed``.

    ``story`` is the element whose slots hold the article. ``closed`` lists elements of their
    parent's own class that hold links instead of text, such as menus without marks. ``fixed``
    lists text runs of their element's own class, which stand wherever it does. At least three
    pages must have either, and no text is fixed if such text makes up most of the pages, as
    in slightly different copies of one story.
    """
    known = {token["token"]: token for token in tokens}
    inner: dict[str, list[str]] = {}
    frame = set()  # tokens of the class of the element around them
    for path, token in known.items():
        parent = path
        while parent:
            parent = parent.rpartition("/")[0]
            if parent in known:
                if "/#" not in path:
                    inner.setdefault(parent, []).append(path)
                if token["pages"] >= 3 and token["vector"] == known[parent]["vector"]:
                    frame.add(path)
                break
    fixed = {path for path in frame if "/#" in path}
    if 2 * sum(known[path]["free"] for path in fixed) > known[""]["free"]:
        fixed = set()
    free = Counter({path: token["free"] for path, token in known.items()})
    for path in fixed:
        around = path
        while around:
            around = around.rpartition("/")[0]
            free[around] -= known[path]["free"]
    closed = [
        path for path in frame if _element(path)[0] in MENUS and known[path]["linked"] > 4 * free[path]
    ]
    titles = [path for path in known if _element(path)[0] == "h1" and free[path] > 0]

    story = ""
    while _element(story)[0] not in ("article", "main") and _element(story)[1] != "main":
        best = max(inner.get(story, ()), key=lambda one: (free[one], one), default=None)
        if best is None or _element(best)[0] not in CONTAINERS or known[best]["times"] != known[best]["pages"]:
            break
        if free[best] < max(1, 0.8 * free[story]):
            break
        if any(one.startswith(f"{story}/") and not one.startswith(f"{best}/") for one in titles):
            break
        story = best
    return {"story": story, "closed": sorted(closed), "fixed": sorted(fixed)}


def deduce_templates(pages: DataFrame, work: Workspace) -> DataFrame:
    """The template of each host with at least two pages in ``host, url, html``.

    The columns are ``host, template``, the latter as ``nest_classes`` returns it.
    """
    tokens = work.save(
        pages.select("host", "url", "html")
        .mapInArrow(_count_tokens, "host string, token string, vector long, pages long, times long, free long, linked long")
        .groupBy("host", "token")
        .agg(F.expr("sum(cast(vector as decimal(38,0)))").alias("vector"),
             *[F.sum(name).alias(name) for name in ("pages", "times", "free", "linked")])
        .where("pages > 1")
        .withColumn("vector", F.expr("cast(pmod(vector, 18446744073709551616BD) as string)")), "tokens")
    hosts = send_if_small(work.save(tokens.where("token = ''").select("host", F.col("pages").alias("all_pages")), "hosts"))
    columns = ("token", "vector", "pages", "times", "free", "linked")

    @F.arrow_udf("story string, closed array<string>, fixed array<string>")
    def nested(tokens: pa.Array) -> pa.Array:
        texts = pa.list_(pa.string())
        template = pa.struct([("story", pa.string()), ("closed", texts), ("fixed", texts)])
        return pa.array(map(nest_classes, tokens.to_pylist()), template)

    return (
        tokens.join(hosts, "host").where("2 * pages > all_pages")
        .groupBy("host").agg(F.collect_list(F.struct(*columns)).alias("tokens"))
        .select("host", nested("tokens").alias("template"))
    )


def main_text(html: str | None, template: dict | None) -> str:
    """What the template of a page's host leaves open in the slots of the story.

    On a page without text there, all open slots count, as they do without a template. If
    articles or main elements have a part in the open text, the rest of it is left out.
    """
    runs, _ = text_runs(html or "")
    runs = [("" if aside else text, path, article) for path, aside, article, text in runs]
    if template:
        closed, fixed = tuple(f"{one}/" for one in template["closed"]), frozenset(template["fixed"])
        runs = [
            ("" if f"{path}/".startswith(closed) or (fixed and not article and _text_token(path, text) in fixed) else text,
             path, article)
            for text, path, article in runs
        ]
        story = f"{template['story']}/"
        inside = [(text if f"{path}/".startswith(story) else "", path, article) for text, path, article in runs]
        if any(text.strip() for text, _, _ in inside):
            runs = inside
    has_article = any(article and text.strip() for text, _, article in runs)
    return " ".join("".join(text if text and (article or not has_article) else " " for text, _, article in runs).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars`` for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. Character references are decoded, white space becomes single
    spaces, and blocks are joined by one space. NULL and empty pages give an empty text.
    Pages without a host in their URL share one template. Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "page-text")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    sources = pages.select("page_id", "url", "html", host.alias("host"))
    templates = work.save(deduce_templates(_without_copies(sources, work), work), "templates")

    @F.arrow_udf("string")
    def extracted(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html.to_pylist(), template.to_pylist()), pa.string())

    return (
        sources.join(templates, "host", "left")
        .select("page_id", "url", extracted("html", "template").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
