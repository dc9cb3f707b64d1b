"""Read HTML in one pass: its tags, its text blocks, and which part of a page they lie in."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

# Quotes count in attribute values only; no part is read twice.
_TAG = re.compile(r"""<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""", re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose content is no markup and no text of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that start and end a block of text.
BLOCK = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
         "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main",
         "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements, and words in the class, id or role of any element, that mark what is not main text.
ASIDE = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "noscript", "select", "svg", "template"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored"}

OPEN, MAIN, ARTICLE = 0, 1, 2


def tokens(page: str, raw: tuple[str, ...] = tuple(RAW)) -> Iterator[tuple[str, str, bool, str]]:
    """(text before the tag, tag name, whether it closes, attributes); the last name is empty.

    Comments and the content of ``raw`` elements are passed over.  What is never
    closed runs to the end of the page.
    """
    at = look = 0
    while (start := page.find("<", look)) >= 0:
        tag = _TAG.match(page, start)
        if tag:
            name = tag[2].lower()
            yield page[at:start], name, bool(tag[1]), tag[3]
            at = look = tag.end()
            if name in raw and not tag[1]:
                end = RAW[name].search(page, at)
                if not end:
                    return
                at = look = end.start()
        elif page[start + 1:start + 2].isalpha() or page[start + 1:start + 2] in tuple("/!?"):
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + 2)
            yield page[at:start], "", False, ""
            if end < 0:
                return
            at = look = end + (3 if comment else 1)
        else:
            look = start + 1
    yield page[at:], "", False, ""


def visible_text(page: str) -> str:
    """All text of a page, its title included, tags read as spaces."""
    return " ".join(html.unescape(text) for text, *_ in tokens(page, ("script", "style")) if text)


def is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    return bool(attributes) and any(word in ASIDE_WORDS for value in _NAMES.findall(attributes)
                                    for word in re.split(r"[^a-z0-9]+", value.lower()))


def text_blocks(page: str) -> list[tuple[int, int, str]]:
    """The text blocks outside of menus, adverts and the like: (part, element, text).

    Parts are ``ARTICLE``, ``MAIN`` and ``OPEN`` (neither).  The outermost articles
    of a page are numbered from 1, and so are its main parts; the open part is
    element 0.  Character references are decoded, white space is one space, and
    empty blocks are left out.
    """
    blocks: list[tuple[int, int, str]] = []
    pieces: list[str] = []
    # The element that is passed over, and how many of its name are open in it.
    hidden, depth = "", 0
    inside, begun = {"article": 0, "main": 0}, {"article": 0, "main": 0}

    def close() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            part = "article" if inside["article"] else "main" if inside["main"] else ""
            blocks.append(({"article": ARTICLE, "main": MAIN}.get(part, OPEN), begun.get(part, 0), text))

    for text, name, closing, attributes in tokens(page):
        if hidden:
            if name == hidden:
                depth += -1 if closing else 1
                hidden = hidden if depth else ""
            continue
        if text:
            pieces.append(html.unescape(text))
        aside = not closing and name not in VOID and name not in RAW and name not in ("html", "body", "main") \
            and is_aside(name, attributes)
        if name in BLOCK or aside:
            close()
        elif name == "br":
            pieces.append(" ")
        if aside:
            hidden, depth = name, 1
        elif name in inside:
            begun[name] += not closing and not inside[name]
            inside[name] = max(0, inside[name] + (-1 if closing else 1))
    close()
    return blocks
