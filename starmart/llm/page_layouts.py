"""Made-up web pages with known main text, for training a block labeller.

The words are random syllables; what differs is how pages lay out an article and what stands
around and within it. The first character of each block of main text is MARK.
"""

from __future__ import annotations

import random

MARK = "\ue000"

#: What holds the article on a page; a name in brackets is a class.
ARTICLE = [
    "article", "main", "main article", "div[content]", "div[post-content]", "div[article-body]", "div[entry-content]", "div[story]", "section[text]",
    "div[main]", "article[post]", "div", "td", "div[container] article", "div[wrapper] div[content]", "main div[page-body]", "",
]
#: Everything else, by what it is: elements that hold it, and phrases that it may use.
OTHERS = {
    "menu": (
        ["nav", "nav[menu]", "div[nav]", "ul[navbar]", "div[breadcrumb]", "header nav", "div[menu]", "ul[main-navigation]", "div[share-buttons]", "div[social]", "div[pagination]", "div[tags]"],
        ["Home", "About us", "Next page", "Share", "Contact", "News"],
    ),
    "header": (["header", "div[header]", "div[masthead]", "header[site-header]", "div[topbar]", "div[site-title]", "div[branding]", "div[logo]"], ["Welcome to", "Daily", "Skip to content"]),
    "footer": (["footer", "div[footer]", "div[copyright]", "footer[site-footer]", "div[legal]", "div[bottom]", "div[colophon]"], ["© 2024", "All rights reserved", "Imprint", "Terms", "© example.org ·"]),
    "sidebar": (
        ["aside", "div[sidebar]", "aside[related]", "div[widget]", "div[recommended]", "div[trending]", "section[related-posts]", "div[popular]", "div[right-column] aside", "div[more-stories]"],
        ["Related articles", "Most read", "See also", "Recent posts"],
    ),
    "notice": (
        ["div[cookie-banner]", "div[notice]", "div[consent]", "div[alert]", "div[gdpr]", "div[newsletter]", "dialog", "div[popup]", "div[modal]", "noscript", "div[paywall]", "div[subscribe]", "div[warning]", "div[message]"],
        ["We use cookies", "Accept all", "Subscribe to our newsletter", "Please enable JavaScript", "Privacy settings"],
    ),
    "advert": (["div[ad]", "div[ads]", "div[advert]", "div[advertisement]", "div[sponsored]", "div[promo]", "aside[ad]", "div[banner-ad]", "section[sponsor]", "p[ad]", "div[adsense]", "figure[ad]"], ["Advertisement", "Buy now", "Sponsored"]),
    "form": (["form", "div[search] form", "form[login]", "div[contact-form]", "form[signup]", "section form"], ["Your name", "E-mail", "Send", "Search", "Password", "Log in"]),
    "comments": (
        ["div[comments]", "section[comments]", "ol[comment-list]", "div[discussion]", "div[comment]", "section[comment-section]", "div[replies]", "div[disqus-thread]", "ul[comments]", "div[reader-comments]", "div[respond]"],
        ["3 comments", "Reply", "says:", "Leave a comment", "2 days ago"],
    ),
}
WRAPPERS = ["", "", "", "div[page]", "div[wrapper]", "div[container]", "div[site] div[inner]", "table tr", "div", "div[layout] div[row]"]


def _syllables() -> list[str]:
    rng = random.Random(0)
    syllables = "an the re ti on er ou é la sch in de ción ä ver los 中 xi".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choices(["", ",", ".", "!"], [20, 2, 2, 0.2])[0] for _ in range(5000)]


WORDS = _syllables()


def _around(holder: str, inner: str) -> str:
    for part in reversed(holder.split()):
        tag, _, name = part.rstrip("]").partition("[")
        inner = f'<{tag} class="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"
    return inner


def training_page(rng: random.Random) -> str:
    """One page; its main text is what stands in blocks that begin with MARK."""
    words = lambda n: " ".join(rng.choices(WORDS, k=n))
    word = lambda: words(1)
    prose = lambda longest=120: words(rng.choice([1, 2, 5, 12, 30, longest])).capitalize() + rng.choice([".", ".", ".", "", "?"])
    main = lambda text: MARK + text

    def paragraph() -> str:
        kind = rng.random()
        if kind < 0.7:
            return f"<p>{main(prose())}" + rng.choice(["</p>", "</p>", "</p>", "", "<br>"])
        if kind < 0.78:
            return f"<p><b>{main(prose())}<br>"
        if kind < 0.84:
            return f"<h{(n := rng.randint(2, 4))}>{main(words(rng.randint(1, 8)))}</h{n}>"
        if kind < 0.9:
            item = lambda: f"<li>{main(rng.choice([prose(10), f'<a href=/x>{words(3)}</a> {words(4)}']))}</li>"
            return f"<ul>{''.join(item() for _ in range(rng.randint(1, 6)))}</ul>"
        if kind < 0.94:
            return f"<blockquote>{main(prose())}</blockquote>"
        if kind < 0.97:
            return f"<p>{main(prose(20))} <a href='/y'>{words(2)}</a> <em>{words(3)}</em> {prose(20)}</p>"
        return f"<table><tr><td>{main(words(2))}</td><td>{main(words(1))}</td></tr></table>"

    def other(kind: str | None = None) -> str:
        kind = kind or rng.choice(list(OTHERS))
        holders, phrases = OTHERS[kind]
        text = lambda: rng.choice([rng.choice(phrases), rng.choice(phrases) + " " + words(3), words(rng.randint(1, 4)), prose(40)])
        if kind == "menu" or rng.random() < 0.15:
            inner = "".join(f"<li><a href='/{i}'>{words(rng.randint(1, 2))}</a></li>" for i in range(rng.randint(1, 9)))
            inner = rng.choice([f"<ul>{inner}</ul>", inner])
        elif kind == "form":
            inner = "".join(rng.choice([f"<label>{text()}</label><input>", f"<p>{text()}</p>", f"<button>{text()}</button>", f"<select><option>{word()}<option>{word()}</select>"]) for _ in range(rng.randint(1, 4)))
        elif kind == "comments":
            single = lambda: rng.choice(["<div class='comment'>{}</div>", "<li>{}</li>", "<article class='comment'>{}</article>", "{}"]).format(f"<h4>{word()}</h4><p>{prose()}</p>")
            inner = (f"<h3>{text()}</h3>" if rng.random() < 0.6 else "") + "".join(single() for _ in range(rng.randint(1, 6)))
        else:
            inner = rng.choice([text(), text(), f"<p>{text()}</p><p>{prose()}</p>", f"<h3>{text()}</h3><p>{text()}</p>", f"{text()} <a href='/'>{words(2)}</a>"])
        return _around(rng.choice(holders), inner)

    def several(kinds: list[str], share: float) -> str:
        return "".join(other(kind) for kind in kinds if rng.random() < share)

    heading = f"<h1>{main(words(rng.randint(1, 12)))}</h1>" if rng.random() < 0.8 else ""
    body = [paragraph() for _ in range(rng.choice([0, 1, 2, 4, 8, 14]))]
    if rng.random() < 0.3:
        body.insert(rng.randint(0, len(body)), "</b></p>" + other(rng.choice(["advert", "sidebar", "notice", "form", "comments", "menu"])))
    holder = rng.choice(ARTICLE)
    if heading and rng.random() < 0.15:
        heading = f"<header>{heading}</header>" if "article" in holder else heading
    article = _around(holder, heading + "".join(body))
    before = several(["notice", "header", "menu", "advert", "form", "sidebar"], 0.4)
    after = several(["comments", "sidebar", "advert", "form", "menu", "footer", "notice"], 0.4)
    title = rng.choice([words(5), ""])
    page = f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>{_around(rng.choice(WRAPPERS), before + article + after)}"
    return page + rng.choice(["</body></html>", ""])
