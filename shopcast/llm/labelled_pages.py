"""Labelled pages from which the page model learns when it is given no others.

All pages are made up. The attribute ``data-main`` marks what belongs to the main text
(``1``) or does not (``0``), for an element and everything below it.
"""

from __future__ import annotations

import re
from itertools import product

_TEXT = ("The harbour town opened its new library on Monday, after four years of building "
         "and a long dispute about the cost of the roof.")
_SHORT = "Visitors came from every part of the district."
_ARTICLE = (f"<h1>Library opens</h1><p>{_TEXT}</p><p>{_SHORT}</p><h2>Costs</h2><p>{_TEXT} {_TEXT}</p>"
            f"<ul><li>{_SHORT}</li><li>{_SHORT}</li></ul><blockquote><p>{_TEXT}</p></blockquote>"
            f"<figure><figcaption>{_SHORT}</figcaption></figure><pre>{_SHORT}</pre>"
            f"<table><tr><th>Year</th><td>{_SHORT}</td></tr></table>")
_LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About us</a></li></ul>"

# Elements that hold the main text, in the ways that sites mark them.
_MAIN = ("<article>", "<article class='post'>", "<article id='article'>", "<main>", "<main id='content'>", "<div class='article-body'>", "<div id='content'>", "<div class='post entry-content'>",
         "<section class='story text'>", "<div id='main' role='main'>", "<div>")
# Elements around or inside the main text that do not belong to it.
_OTHER = tuple(
    [f"<{tag}>{_LINKS}</{tag}>" for tag in ("nav", "header", "footer", "aside", "menu")]
    + [f"<{tag}><p>{_TEXT}</p></{tag}>" for tag in ("footer", "aside", "header")]
    + [f"<div class='{name}'>{_LINKS}</div>" for name in (
        "menu", "navbar nav", "breadcrumb breadcrumbs", "sidebar", "widget", "related links", "tags", "pagination pager",
        "social share", "top-bar", "toolbar")]
    + [f"<div class='{name}'><p>{_TEXT}</p><div><p>{_SHORT}</p></div></div>" for name in (
        "ad", "ads advert", "advertisement", "sponsored sponsor promo", "banner", "cookie notice", "cookies consent",
        "gdpr privacy", "alert", "notice", "popup modal overlay", "newsletter subscribe signup", "footer", "header",
        "copyright legal disclaimer", "comment", "comments", "comment-list replies reply", "respond discussion disqus",
        "sidebar", "related recommended", "author-box", "login")]
    + [f"<section id='comments'><h3>Comments</h3><ol><li><p>{_TEXT}</p></li></ol></section>",
       f"<form><label>Name</label><input><textarea>{_SHORT}</textarea><select><option>One</option></select>"
       f"<button>Send</button><p>{_SHORT}</p></form>", "<div><button>Share</button></div>",
       f"<dialog><p>{_SHORT}</p></dialog>", f"<noscript><p>{_SHORT}</p></noscript>",
       f"<div role='navigation'>{_LINKS}</div>", f"<div role='complementary'><p>{_TEXT}</p></div>"])


def _marked(element: str, label: int) -> str:
    end = element.index(">")
    return f"{element[:end]} data-main='{label}'{element[end:]}"


def labelled_pages() -> list[str]:
    """One page for each pair of a main element and another one, with others inside it."""
    pages = []
    for i, (main, other) in enumerate(product((*_MAIN, ""), _OTHER)):
        inside = "".join(_marked(_OTHER[(i * 7 + k * 11) % len(_OTHER)], 0) for k in range(i % 6))
        if main:
            body = f"{_marked(main, 1)}{_ARTICLE}{inside}</{main[1:-1].split()[0]}>"
        else:
            # The main text stands among the other elements, without one of its own.
            body = re.sub(r"<(\w+)", r"<\1 data-main='1'", _ARTICLE) + inside
        other = _marked(other, 0)
        body = body + other if i % 2 else other + body
        if i % 4 == 0:
            body = f"<div class='container wrapper page'>{body}</div>"
        pages.append(f"<html><body>{body}</body></html>" if i % 5 else body)
    # Bare pages: text without an element of its own.
    return pages + [f"<body data-main='1'>{_TEXT}<br>{_TEXT}{_ARTICLE}{_marked(other, 0)}</body>" for other in _OTHER]
