"""Main text of web pages by a graphical model over the document tree.

Each block element is content or not.  What an element looks like speaks for
one or the other, and parents and children tend to agree.  Messages passed up
and down the tree turn both into a probability per element.  The weights are
learned from labelled pages.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNREAD = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|button|iframe|svg|object|canvas)\b[^<>]*+>.*?(?:</\1\s*>|\Z)")
PART = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*+>|([^<]++|<)""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
WORD = re.compile(r"[a-z]+")
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: What an opening tag closes if it is still open, up to the elements that hold both.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
#: Words in class, id and role that mark parts of a page.
MARKS = frozenset("""ad ads advert advertisement article banner body breadcrumb breadcrumbs comment comments consent content cookie copyright
    disqus entry footer form gdpr header login main menu meta modal nav navbar navigation newsletter notice pagination popup post promo related
    reply respond search share sidebar signup social sponsor sponsored story subscribe tags text toolbar widget""".split())


class Page:
    """Block elements of a page in order, with parent, features and the places of their texts."""

    def __init__(self, source: str, known: dict[tuple[str, str], tuple[str, ...]]):
        self.parent, self.looks, self.kept = [-1], [("tag body",)], [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        letters, linked = [0], [0]
        open_ = [("html", 0)]  # tag, block element that it belongs to
        times: Counter[str] = Counter()  # each tag in open_
        block = links = 0
        for closing, tag, attributes, text in PART.findall(UNREAD.sub(" ", source)):
            if text:
                node = open_[-1][1]
                self.texts.append((node, block, text))
                letters[node] += len(text)
                if links:
                    linked[node] += len(text)
                continue
            tag = tag.lower()
            if tag in ("", "html", "body", "head") or tag in EMPTY:
                block += tag in BLOCKS
                continue
            if tag == "br":
                self.texts.append((open_[-1][1], block, " "))
                continue
            if closing:
                while times[tag]:  # end tags of tags that are not open are passed over
                    last, _ = open_.pop()
                    times[last] -= 1
                    links -= last == "a"
                    if last == tag:
                        break
                block += tag in BLOCKS
                continue
            if tag in BLOCKS:
                block += 1
                shut, within = CLOSES.get(tag, ({"p"}, BLOCKS - {"p"}))
                for k in range(len(open_) - 1, 0, -1) if any(times[t] for t in shut) else ():
                    if open_[k][0] in shut:
                        gone = Counter(t for t, _ in open_[k:])
                        times -= gone
                        links -= gone["a"]
                        del open_[k:]
                        break
                    if open_[k][0] in within:
                        break
                looks = known.get((tag, attributes))
                if looks is None:
                    marks = sorted(MARKS & set(WORD.findall(" ".join(NAMES.findall(attributes)).lower())))
                    looks = (f"tag {tag}", *(f"mark {m}" for m in marks))
                    if len(known) < 100_000:
                        known[tag, attributes] = looks
                self.parent.append(open_[-1][1])
                self.looks.append(looks)
                self.kept.append("data-main" in attributes)
                letters.append(0)
                linked.append(0)
                open_.append((tag, len(self.parent) - 1))
                times[tag] += 1
            else:
                links += tag == "a"
                open_.append((tag, open_[-1][1]))
                times[tag] += 1
        for i in range(len(letters) - 1, 0, -1):
            letters[self.parent[i]] += letters[i]
            linked[self.parent[i]] += linked[i]
        self.looks = [(*looks, f"length {min(n, 2000).bit_length() // 2}", "links" if 2 * m > n else "few links")
                      for looks, n, m in zip(self.looks, letters, linked)]


class TreeModel:
    """Weights of features and of the labels of parent and child."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pair = [[0.0, 0.0], [0.0, 0.0]]

    def marginals(self, page: Page) -> tuple[list[float], np.ndarray]:
        """Probability of each element to be content, and expected counts of the label pairs of parent and child."""
        get, parent, n = self.weights.get, page.parent, len(page.parent)
        (p00, p01), (p10, p11) = [[math.exp(x) for x in row] for row in self.pair]
        no, yes = [1.0] * n, [math.exp(max(-30.0, min(30.0, sum(get(f, 0.0) for f in looks)))) for looks in page.looks]
        up: list[tuple[float, float]] = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            total = no[i] + yes[i]
            no[i] /= total
            yes[i] /= total
            up[i] = a, b = p00 * no[i] + p01 * yes[i], p10 * no[i] + p11 * yes[i]
            at = parent[i]
            no[at], yes[at] = no[at] * a, yes[at] * b
            if no[at] + yes[at] < 1e-100 or no[at] + yes[at] > 1e100:
                total = no[at] + yes[at]
                no[at], yes[at] = no[at] / total, yes[at] / total
        out, pairs = [yes[0] / (no[0] + yes[0])], np.zeros((2, 2))
        for i in range(1, n):
            q = out[parent[i]]
            a, b = (1 - q) / up[i][0], q / up[i][1]
            joint = a * p00 * no[i], a * p01 * yes[i], b * p10 * no[i], b * p11 * yes[i]
            total = sum(joint)
            out.append((joint[1] + joint[3]) / total)
            pairs += np.reshape(joint, (2, 2)) / total
        return out, pairs

    def fit(self, pages: list[str], rounds: int = 150, decay: float = 1e-3) -> TreeModel:
        """Learn from pages whose content elements carry the attribute ``data-main``."""
        read = [Page(p, {}) for p in pages]
        pair, speed = np.zeros((2, 2)), 0.5
        squares: dict[str, float] = {}
        pair_squares = np.zeros((2, 2))
        for _ in range(rounds):
            slope: dict[str, float] = {}
            pair_slope = -decay * len(read) * pair
            for page in read:
                belief, expected = self.marginals(page)
                for looks, true, p in zip(page.looks, page.kept, belief):
                    for f in looks:
                        slope[f] = slope.get(f, 0.0) + true - p
                for i in range(1, len(belief)):
                    pair_slope[int(page.kept[page.parent[i]]), int(page.kept[i])] += 1
                pair_slope -= expected
            for f, g in slope.items():
                g -= decay * len(read) * self.weights.get(f, 0.0)
                squares[f] = squares.get(f, 1e-6) + g * g
                self.weights[f] = self.weights.get(f, 0.0) + speed * g / math.sqrt(squares[f])
            pair_squares += pair_slope**2 + 1e-6
            pair += speed * pair_slope / np.sqrt(pair_squares)
            self.pair = pair.tolist()
        return self

    def text(self, source: str | None, known: dict) -> str:
        """Content blocks of a page, one per line."""
        page = Page(source or "", known)
        belief, _ = self.marginals(page)
        lines, last = [], None
        for node, block, text in page.texts:
            if belief[node] > 0.5:
                if block != last:
                    lines.append([])
                    last = block
                lines[-1].append(text)
        return "\n".join(filter(None, (" ".join(html.unescape("".join(line)).split()) for line in lines)))


def example_pages(n: int = 120, seed: int = 1) -> list[str]:
    """Made-up labelled pages in common layouts; content elements carry ``data-main``."""
    draw = random.Random(seed)
    pick = draw.choice
    words = lambda a, b: " ".join("x" * draw.randint(2, 9) for _ in range(draw.randint(a, b)))
    links = lambda: "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 9)))

    def prose(label: str) -> str:
        parts = []
        for _ in range(pick([1, 1, 2, 3, 5, 9])):
            tag = pick(["p"] * 9 + ["h2", "h3", "blockquote", "pre"])
            inner = words(1, 6) if tag[0] == "h" else words(1, pick([4, 20, 90]))
            parts.append(f"<{tag}{label}>{inner}</{tag}>")
        if draw.random() < 0.25:
            parts.append(f"<ul{label}>" + "".join(f"<li{label}>{words(2, 20)}</li>" for _ in range(3)) + "</ul>")
        if draw.random() < 0.1:
            parts.append(f"<table{label}>" + "".join(f"<tr{label}><td{label}>{words(1, 5)}</td><td{label}>{words(1, 5)}</td></tr>" for _ in range(3)) + "</table>")
        draw.shuffle(parts)
        return "".join(parts)

    def beside() -> str:
        mark = lambda *names: pick([f' class="{pick(names)}"', f' id="{pick(names)}"', f' class="{pick(names)} x{draw.randint(1, 9)}"'])
        return pick([
            lambda: f"<nav><ul>{links()}</ul></nav>",
            lambda: f"<div{mark('menu', 'nav', 'navbar', 'breadcrumbs')}><ul>{links()}</ul></div>",
            lambda: f"<aside><h3>{words(1, 4)}</h3><p>{words(3, 40)}</p></aside>",
            lambda: f"<div{mark('sidebar', 'widget', 'related')}><h3>{words(1, 4)}</h3><ul>{links()}</ul><p>{words(3, 30)}</p></div>",
            lambda: f"<div{mark('ad', 'ads', 'advert', 'banner', 'sponsored', 'promo')}>{pick([words(3, 25), '<p>' + words(3, 25) + '</p>'])}</div>",
            lambda: f"<div{mark('cookie', 'consent', 'notice', 'gdpr', 'popup')}><p>{words(5, 40)}</p></div>",
            lambda: f"<form><p>{words(1, 9)}</p><div>{words(1, 9)}</div></form>",
            lambda: f"<div{mark('newsletter', 'subscribe', 'login', 'search', 'signup')}><form><p>{words(3, 20)}</p></form></div>",
            lambda: f"<div{mark('share', 'social', 'tags', 'meta')}>{words(1, 8)}</div>",
        ])()

    def comments() -> str:
        mark = pick(["comments", "comment-list", "respond", "disqus"])
        tag, own = pick(["div", "section", "ol"]), pick(["div", "article", "li"])
        return f'<{tag} {pick(["id", "class"])}="{mark}"><h3>{words(1, 3)}</h3>' + "".join(
            f'<{own} class="comment"><p>{words(2, 60)}</p></{own}>' for _ in range(draw.randint(1, 6))) + f"</{tag}>"

    pages = []
    for _ in range(n):
        label = " data-main"
        title = f"<h1{label}>{words(2, 12)}</h1>"
        if draw.random() < 0.15:
            title = f"<header{label}>{title}</header>"
        inner = [title, prose(label)]
        if draw.random() < 0.6:
            inner += [beside() for _ in range(pick([0, 0, 1]))] + [prose(label)]
        tail = comments() if draw.random() < 0.35 else ""
        inner.append(tail if draw.random() < 0.4 else "")
        kind = draw.random()
        if kind < 0.45:
            body = f"<article{label}>{''.join(inner)}</article>"
        elif kind < 0.7:
            body = f"<main{label}>{''.join(inner)}</main>"
        elif kind < 0.9:
            body = f'<div{label} {pick(["id", "class"])}="{pick(["content", "post", "entry-content", "article-body", "main", "story", "text"])}">{"".join(inner)}</div>'
        else:
            body = "".join(inner)
        head = pick(["", f"<header><h1>{words(1, 3)}</h1></header>", f"<header><p>{words(1, 9)}</p><nav><ul>{links()}</ul></nav></header>", f'<div class="header">{words(1, 5)}</div>'])
        foot = pick([f"<footer>{words(3, 25)}</footer>", f"<footer><p>{words(3, 25)}</p></footer>", f'<div class="{pick(["footer", "copyright"])}"><p>{words(3, 25)}</p></div>', ""])
        pages.append(head + "".join(beside() for _ in range(draw.randint(0, 3))) + body + ("" if inner[-1] else tail) + "".join(beside() for _ in range(draw.randint(0, 2))) + foot)
    return pages


def main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Adds ``text``, the main text of the column ``html``, to ``pages``; null html and pages without content give an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model or TreeModel().fit(example_pages()))
    pages = pages.drop("text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for frame in frames:
            yield frame.drop(columns="html").assign(text=[shared.value.text(page, known) for page in frame["html"]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html") + ", text string"
    return pages.mapInPandas(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return main_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
