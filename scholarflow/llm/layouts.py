"""Labelled web pages to train the block labeller on.

Pages are laid out at random from the parts that sites are built of, filled
with made-up words, and each part is known to be article text or not.
"""

from __future__ import annotations

import random

_SYLLABLES = "an ba ce di el fo gu ha in jo ka le mi no or pe qu ra si ta un ve wi xo ya zu".split()
#: Parts around an article: element, class names it may have, and the words that are common in it.
_AROUND = {
    "menu": (("nav", "ul", "div"), ("menu", "nav", "navbar", "breadcrumb", "links", "tabs"), "home about contact menu"),
    "header": (("header", "div"), ("header", "masthead", "top", "logo", "banner"), "login search sign in"),
    "footer": (("footer", "div"), ("footer", "bottom", "legal", "copyright"), "© copyright privacy terms rights reserved ·"),
    "sidebar": (("aside", "div", "section"), ("sidebar", "related", "widget", "popular", "recommended"), "related more read also"),
    "notice": (("div", "section"), ("cookie", "notice", "consent", "alert", "popup", "newsletter"), "cookies accept subscribe newsletter"),
    "advert": (("div", "ins", "aside"), ("ad", "ads", "advert", "sponsor", "promo"), "sponsored advertisement buy now"),
    "form": (("form",), ("form", "search", "signup", "contact"), "name email send submit"),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies", "discussion", "respond"), "reply said comments ago"),
    "share": (("div", "ul"), ("share", "social", "tags", "follow"), "share tweet follow"),
}
#: What an article may lie in: element and class name. `?` stands for a made-up name, as
#: sites choose their own; without an element, the article lies straight in what is around it.
_ARTICLE = (
    ("article", ""),
    ("main", ""),
    ("div", "content"),
    ("div", "post"),
    ("section", "entry"),
    ("div", ""),
    ("div", "?"),
    ("section", "?"),
    ("", ""),
    ("", ""),
)
#: Elements that may span the whole page, menus and all.
_AROUND_ALL = ("div", "div class='page'", "form action='/'", "form action='/'", "div class='?'", "center", "table><tr><td")


def labelled_page(rng: random.Random) -> tuple[str, list[int]]:
    """One page and, for each of its blocks, 1 for article text and 0 for the rest."""
    html, labels = ["<!DOCTYPE html><html><head><title>x</title></head><body>"], []

    def words(low: int, high: int, common: str = "") -> str:
        made = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        if common and rng.random() < 0.5:
            made[rng.randrange(len(made))] = rng.choice(common.split())
        text = " ".join(made)
        return text.capitalize() + "." if rng.random() < 0.7 else text

    def around(kind: str) -> None:
        tags, names, common = _AROUND[kind]
        tag = rng.choice(tags)
        # A plain div says what it is only by its name.
        name = f' class="{rng.choice(names)}"' if tag in ("div", "section", "ul", "ol") or rng.random() < 0.5 else ""
        html.append(f"<{tag}{name}>")
        inner = {"ul": "li", "ol": "li"}.get(tag) or rng.choice(("", "p", "li", "div", "h3"))
        for _ in range(rng.randint(1, 7 if inner else 1)):
            text = words(1, 60 if kind in ("comments", "footer", "advert", "notice") else 12, common)
            if kind in ("menu", "share") or rng.random() < 0.2:
                text = f'<a href="#">{text}</a>'
            html.append(f"<{inner}>{text}</{inner}>" if inner else text)
            labels.append(0)
        html.append(f"</{tag}>")

    def made_up(markup: str) -> str:
        return markup.replace("?", "".join(rng.choices(_SYLLABLES, k=3)))

    spans = [made_up(rng.choice(_AROUND_ALL)) for _ in range(rng.choice((0, 0, 0, 1, 1, 2)))]
    html += [f"<{span}>" for span in spans]
    before = [k for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [k for k in ("share", "sidebar", "advert", "form", "comments", "notice", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    for kind in before:
        around(kind)
    tag, name = rng.choice(_ARTICLE)
    nested = [made_up(rng.choice(("div", "div class='?'"))) for _ in range(rng.choice((0, 0, 1, 2)))]
    if tag:
        nested.append(tag + (made_up(f" class='{name}'") if name else ""))
    html += [f"<{one}>" for one in nested]
    if rng.random() < 0.8:
        html.append(f"<h1>{words(1, 14)}</h1>")
        labels.append(1)
    inside = ("advert", "share", "sidebar", "comments", "form")
    for _ in range(rng.choice((0, 1, 3, 8, 20))):
        kind = rng.choice(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"))
        text = words(1, rng.choice((3, 30, 90)))
        if rng.random() < 0.2:
            text = f"<b>{text}" + "</b>" * rng.randint(0, 1)
        wrap = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>")}.get(kind, ("", ""))
        html.append(f"{wrap[0]}<{kind}>{text}</{kind}>{wrap[1]}")
        labels.append(1)
        if rng.random() < 0.04:
            around(rng.choice(inside))
    html += [f"</{one.split()[0]}>" for one in reversed(nested)]
    for kind in after:
        around(kind)
    html += ["</td></tr></table>" if span[:5] == "table" else f"</{span.split()[0]}>" for span in reversed(spans)]
    html.append("</body></html>" if rng.random() < 0.9 else "")
    return "".join(html), labels
