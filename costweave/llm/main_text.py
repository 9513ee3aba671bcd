"""Extract the main text of web pages from the containers that most pages of a site agree on."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import map_arrow, spread_join
from costweave.llm.site_lines import host_of
from costweave.session import stash

# Text up to the next comment, declaration, tag or end of page.
TOKEN = re.compile(r"""([^<]*+)(?:<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|(<)|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is no text.
HIDDEN = {"script", "style", "title", "template", "textarea", "noscript", "svg", "iframe", "object", "canvas"}
# Elements that never hold the main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"}
# Elements that can hold it.
CONTAINERS = {"body", "main", "article", "section", "div", "td", *ASIDE}
# Elements that stay inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# First or last words of class names for parts around the main text.
AROUND = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
          "cookie", "cookies", "discussion", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
          "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "recommended", "related", "replies", "respond",
          "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "topbar", "widget"}

# Words in the names of containers that hold an article whole.
WHOLE = {"article", "post", "entry", "hentry", "story"}


def _words(name: str) -> list[str]:
    return [word for word in re.split(r"[^a-z]+", name) if word]


def _is_around(tag: str, names: list[str], inside_article: bool) -> bool:
    """Whether an element belongs to the parts around the main text, by its tag and names."""
    if tag in ASIDE:
        return tag != "header" or not inside_article
    if tag in ("body", "main", "article") and not {"comment", "comments"} & set(names):
        return False
    for name in names:
        words = _words(name)
        if words and words[0] not in ("has", "no", "with", "without") and (words[0] in AROUND or words[-1] in AROUND):
            return True
    return False


class Page:
    """The text blocks of a page, each with the container it lies in.

    Containers are numbered in page order: ``paths`` has each one's tags and
    first class names from the body down, without digits, ``parents`` the
    container around it, and ``whole`` tells which ones hold whole articles. Text in menus, notices, comments and the like is left out.
    """

    def __init__(self, html: str):
        self.paths, self.parents, self.whole = ["body"], [0], [False]
        self.blocks: list[tuple[int, str, int, bool]] = []
        stack, skipped, links, text, linked, heading = [("body", 0)], None, 0, [], 0, False
        at, lowered = 0, None

        def flush():
            nonlocal text, linked
            words = " ".join("".join(text).split())
            if words:
                self.blocks.append((stack[-1][1], words, linked, heading))
            text, linked = [], 0

        while at < len(html):
            token = TOKEN.match(html, at)
            at = max(token.end(), at + 1)
            data, closing, tag, attributes, stray = token.groups()
            data = data + (stray or "")
            if data and skipped is None:
                data = unescape(data)
                text.append(data)
                linked += len(data.strip()) if links else 0
            if tag is None:
                continue
            tag = tag.lower()
            if tag in HIDDEN:
                if not closing and not attributes.endswith("/"):
                    lowered = lowered or html.lower()
                    end = lowered.find("</" + tag, at)
                    at = len(html) if end < 0 else end
                continue
            if tag in INLINE:
                if tag == "br" and skipped is None:
                    text.append(" ")
                links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
                continue
            if skipped is None:
                flush()
            links, heading = 0, not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            if tag not in CONTAINERS or tag == "body":
                continue
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
                    skipped = None if skipped is not None and depth <= skipped else skipped
                continue
            names = [name.lower() for found in NAMES.findall(attributes) for part in found for name in part.split()]
            inside = any(open_tag in ("article", "main") for open_tag, _ in stack)
            if skipped is None and _is_around(tag, names, inside):
                skipped = len(stack)
            parent = stack[-1][1]
            kind = re.sub(r"\d+", "", names[0]) if names else ""
            stack.append((tag, len(self.paths)))
            self.paths.append(f"{self.paths[parent]}/{tag}.{kind}" if kind else f"{self.paths[parent]}/{tag}")
            self.parents.append(parent)
            self.whole.append(tag == "article" or any(WHOLE & set(_words(name)) for name in names))
        if skipped is None:
            flush()

    def best(self) -> int | None:
        """The container that scores best: the innermost one with most of the running text, or the article around it."""
        scores, wordy = defaultdict(int), defaultdict(int)
        for container, words, linked, heading in self.blocks:
            score = 0 if heading else len(words) - 2 * linked
            while True:
                scores[container] += score
                wordy[container] += not heading
                if not container:
                    break
                container = self.parents[container]
        if scores[0] <= 0:
            return None
        found = max((k for k in scores if 4 * scores[k] >= 3 * scores[0]), key=lambda k: (self.paths[k].count("/"), scores[k], -k))
        above = found
        while above:
            # An article around it, or a container that adds no more than headings, belongs to the text.
            if self.whole[above] or wordy[above] == wordy[found]:
                found = above
            above = self.parents[above]
        return found

    def text_in(self, path: str) -> str:
        """The blocks inside the containers of a path, with an empty line between them."""
        inside = [own == path for own in self.paths]
        for container in range(1, len(inside)):
            inside[container] |= inside[self.parents[container]]
        return "\n\n".join(words for container, words, *_ in self.blocks if inside[container])


def host_paths(pages: DataFrame, html_col: str = "html", min_share: float = 0.01) -> DataFrame:
    """Per ``site``: the container ``paths`` that at least two pages and ``min_share`` of all vote for, most votes first.

    ``pages`` has a column ``site``; every page votes for the path of its best container.
    """
    def rows(batch):
        votes = defaultdict(int)
        for site, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            page = Page(html.as_py() or "")
            found = page.best()
            votes[site, page.paths[found] if found is not None else None] += 1
        if votes:
            sites, paths = zip(*votes, strict=True)
            yield {"site": pa.array(sites, pa.string()), "path": pa.array(paths, pa.string()), "votes": pa.array(votes.values(), pa.int64())}

    known = pages.where("site is not null").select("site", F.col(html_col).cast("string"))
    votes = map_arrow(known, rows, "site string, path string, votes long").groupBy("site", "path").agg(F.sum("votes").alias("votes"))
    votes = stash(votes, "path_votes")
    totals = votes.groupBy("site").agg(F.sum("votes").alias("pages"))
    strong = votes.join(totals, "site").where(F.col("path").isNotNull() & (F.col("votes") >= F.greatest(F.lit(2), min_share * F.col("pages"))))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return strong.groupBy("site").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text`` to ``pages``: the article of each page, without what surrounds it on the site.

    Every page scores its containers, the pages of a host vote on their paths,
    and each page is read again at the path with most votes that it has text
    at. Pages without a host or such a path use their own best container.
    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by an empty line. Pages that are NULL, empty
    or without running text give an empty text. A column ``text`` or ``site`` of ``pages`` is replaced.
    """
    columns = [c for c in pages.columns if c not in ("text", "site")]
    sited = pages.select(*columns, host_of(F.col(url_col)).alias("site"))
    voted = stash(host_paths(sited, html_col), "host_paths")
    joined = spread_join(sited, voted, "site", "left").select(*columns, "paths")
    html_at, paths_at = columns.index(html_col), len(columns)

    def read(html: str, paths: list[str] | None) -> str:
        page = Page(html)
        text = next(filter(None, map(page.text_in, paths or ())), "")
        own = None if text else page.best()
        return text if own is None else page.text_in(page.paths[own])

    def rows(batch):
        texts = [read(html.as_py() or "", paths) for html, paths in
                 zip(batch.column(html_at), batch.column(paths_at).to_pylist(), strict=True)]
        yield dict(zip(batch.schema.names[:-1], batch.columns[:-1], strict=True)) | {"text": pa.array(texts, pa.string())}

    return map_arrow(joined, rows, joined.select(*columns, F.lit("").alias("text")).schema)
