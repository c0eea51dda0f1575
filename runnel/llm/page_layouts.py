"""Made-up web pages with known main text, to train the page model on.

Real pages come without labels. These pages vary what tells an article from
what surrounds it: element names, class and id words, depth, text lengths and
link shares. Elements of the article bear the attribute ``data-main``, which
the features never see.
"""

from __future__ import annotations

import random

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wo xi yo zu er an st ing".split()
#: Class and id words seen on the parts of a page that are not its main text.
AROUND = {
    "nav": ["menu", "navbar", "main-nav", "breadcrumb"],
    "header": ["site-header", "masthead", "top-bar"],
    "aside": ["sidebar", "related", "widget"],
    "footer": ["site-footer", "footer", "copyright"],
    "ad": ["ad", "advert", "sponsored", "promo", "banner"],
    "notice": ["cookie-notice", "consent", "newsletter", "notice"],
    "comments": ["comments", "comment-list", "reader-comments", "discussion"],
    "form": ["search-form", "login", "subscribe"],
}
MAIN = ["content", "article-body", "post", "entry-content", "story", "main"]
#: Names of articles and of frames around whole pages that sound like something else.
MISLEADING_MAIN = ["top-story", "post comments-open", "story share", "header-article", "banner-post",
                   "related-story", "widget-content"]
FRAMES = ["page", "wrapper", "container", "has-sidebar", "top", "with-banner", "nav-open", "share-page",
          "no-comments", "header-fixed", "has-ads", "page-top"]


def training_pages(count: int = 1000, seed: int = 11) -> list[str]:
    """``count`` pages; the same for the same seed."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
                        for _ in range(rng.randint(low, high))).capitalize() + "."

    def links(low: int, high: int) -> str:
        one = lambda: f'<a href="/x">{words(1, 3)}</a>'
        if rng.random() < 0.6:
            return "<ul>" + "".join(f"<li>{one()}</li>" for _ in range(rng.randint(low, high))) + "</ul>"
        return " | ".join(one() for _ in range(rng.randint(low, high)))

    def around(kind: str) -> str:
        tag = kind if kind in ("nav", "header", "aside", "footer", "form") and rng.random() < 0.6 else "div"
        name = ""
        if tag == "div" or rng.random() < 0.4:
            name = f' {rng.choice(["class", "id"])}="{rng.choice(AROUND[kind])}"'
        body = {
            "nav": lambda: links(3, 9),
            "header": lambda: rng.choice([f"<h1>{words(1, 3)}</h1>", f"<p>{words(2, 6)}</p>"]) + links(0, 5),
            "aside": lambda: f"<h3>{words(1, 4)}</h3>" + rng.choice([links(2, 8), f"<p>{words(5, 40)}</p>"]),
            "footer": lambda: rng.choice([f"&copy; {words(3, 30)}", f"<p>{words(3, 30)}</p>" + links(1, 6)]),
            "ad": lambda: rng.choice([words(3, 40), f"<p>{words(3, 40)}</p>", f'<a href="/a">{words(2, 9)}</a>']),
            "notice": lambda: f"<p>{words(6, 40)}</p><button>{words(1, 2)}</button>",
            "comments": lambda: f"<h3>{words(1, 2)}</h3>" + "".join(
                f'<div class="comment"><b>{words(1, 2)}</b><p>{words(4, 60)}</p></div>'
                for _ in range(rng.randint(1, 6))),
            "form": lambda: f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>",
        }[kind]()
        return f"<{tag}{name}>{body}</{tag}>"

    def inline() -> str:
        text = words(1, 120) if rng.random() < 0.85 else words(1, 8)
        if rng.random() < 0.3:
            text += f' <a href="/y" data-main>{words(1, 4)}</a> ' + words(2, 20)
        return f"<b data-main>{text}</b>" if rng.random() < 0.1 else text

    def heading() -> str:
        text, kind = f"<h1 data-main>{words(1, 12)}</h1>", rng.random()
        if kind < 0.2:
            name = rng.choice(["", "", ' class="entry-header"', ' class="article-header"', ' class="top"'])
            return f"<header{name} data-main>{text}{rng.choice(['', f'<p data-main>{words(2, 9)}</p>'])}</header>"
        return f"<div data-main>{text}</div>" if kind < 0.25 else text

    def article() -> str:
        """The article in an element of its own, or its bare parts."""
        parts = [heading()] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.8:
                parts.append(f"<p data-main>{inline()}</p>")
            elif kind < 0.87:
                parts.append(f"<h2 data-main>{words(1, 6)}</h2>")
            elif kind < 0.92:
                parts.append("<ul data-main>" + "".join(f"<li data-main>{words(2, 20)}</li>"
                                                        for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.95:
                parts.append(f"<blockquote data-main><p data-main>{words(5, 40)}</p></blockquote>")
            else:
                parts.append(around(rng.choice(["ad", "aside", "notice"])))
        if rng.random() < 0.15:
            parts.append(around("comments"))
        tag = rng.choice(["article", "article", "main", "div", "div", "section", "td", ""])
        if not tag:
            return "".join(parts)
        name = ""
        if rng.random() < (0.3 if tag in ("article", "main") else 0.7):
            names = MISLEADING_MAIN if rng.random() < 0.25 else MAIN
            name = f' {rng.choice(["class", "id"])}="{rng.choice(names)}"'
        body = f"<{tag}{name} data-main>{''.join(parts)}</{tag}>"
        return f"<table data-main><tr data-main>{body}</tr></table>" if tag == "td" else body

    def frame(body: str) -> str:
        """The page's parts inside an element around them all."""
        kind = rng.random()
        if kind < 0.15:
            return f'<form action="/"{rng.choice(["", " id=main-form"])} data-main>{body}</form>'
        if kind < 0.25:
            return f"<table data-main><tr data-main><td data-main>{body}</td></tr></table>"
        return f'<div {rng.choice(["class", "id"])}="{rng.choice(FRAMES)}" data-main>{body}</div>'

    pages = []
    for _ in range(count):
        before = [around(rng.choice(["nav", "header", "ad", "notice", "form"]))
                  for _ in range(rng.randint(0, 3))]
        after = [around(rng.choice(["aside", "comments", "ad", "footer", "nav", "notice", "form"]))
                 for _ in range(rng.randint(0, 3))]
        main = article()
        if rng.random() < 0.25:
            main = frame(main)
        body = "".join([*before, main, *after])
        if rng.random() < 0.45:
            body = frame(body)
        name = f' class="{" ".join(rng.choices(FRAMES, k=rng.randint(1, 2)))}"' if rng.random() < 0.3 else ""
        pages.append(f"<html data-main><head><title>{words(1, 9)}</title></head>"
                     f"<body{name} data-main>{body}</body></html>")
    return pages
