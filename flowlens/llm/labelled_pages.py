"""Labelled pages for training the text extractor, composed from common page layouts.

All text is made up. Elements that hold main text carry the attribute data-main.
"""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo xu ya ze an er in on us".split()
CONTAINERS = ['article', 'main', 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry-content"',
              'section class="story"', 'div class="article-text"', 'article class="post"', 'div class="main"', 'div', 'div id="text"']
MENUS = ['nav', 'div class="menu"', 'div id="navigation"', 'div class="breadcrumbs"', 'ul class="nav"', 'div class="navbar"', 'header role="navigation"']
ASIDES = ['aside', 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"', 'section class="recommended"', 'div class="share social"']
ADVERTS = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="banner"', 'div class="sponsored"', 'div id="promo"', 'aside class="ad"']
NOTICES = ['div class="cookie"', 'div class="cookie-notice"', 'div id="consent"', 'div class="notice"', 'div role="alert"', 'div class="popup"', 'div class="newsletter subscribe"']
COMMENTS = ['div class="comments"', 'section id="comments"', 'div id="disqus"', 'ol class="comment-list"', 'section class="responses replies"', 'div class="comment"']
HEADERS = ['header', 'div class="header"', 'div id="masthead"', 'div class="site-header"', 'div class="logo"']
FOOTERS = ['footer', 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div class="legal"', 'div class="site-footer"']


def _words(rng: random.Random, least: int, most: int) -> str:
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(made).capitalize()


def _element(opening: str, inside: str) -> str:
    return f"<{opening}>{inside}</{opening.split()[0]}>"


def _main(rng: random.Random) -> str:
    """Headings, paragraphs of any length, lists, quotes and tables, all marked."""
    mark = lambda tag, text: f'<{tag} data-main="1">{text}</{tag}>'
    parts = [mark("h1", _words(rng, 2, 12))] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(mark("p", _words(rng, 1, rng.choice([3, 20, 80])) + rng.choice([".", ".", "", "!"])))
        elif kind < 0.85:
            parts.append(mark(rng.choice(["h2", "h3"]), _words(rng, 1, 8)))
        elif kind < 0.93:
            parts.append(_element("ul", "".join(mark("li", _words(rng, 1, 15)) for _ in range(rng.randint(1, 5)))))
        else:
            parts.append(_element("blockquote", mark("p", _words(rng, 5, 40) + ".")))
    return "".join(parts)


def _side(rng: random.Random, openings: list[str], most: int = 12) -> str:
    """Text that isn't main: bare, in paragraphs, or in lists of links."""
    text = lambda: rng.choice(["", "", "", "\N{COPYRIGHT SIGN} "]) + _words(rng, 1, most) + rng.choice([".", ""])
    inside = rng.choice([
        text, lambda: "".join(f"<p>{text()}</p>" for _ in range(rng.randint(1, 4))),
        lambda: _element("ul", "".join(f'<li><a href="#">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))),
        lambda: f"<h3>{_words(rng, 1, 4)}</h3><p>{text()}</p>"])
    return _element(rng.choice(openings), inside())


def _form(rng: random.Random) -> str:
    return f"<form><label>{_words(rng, 1, 5)}</label><input><p>{_words(rng, 1, 10)}</p></form>"


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        some = lambda chance, part: part() if rng.random() < chance else ""
        main = _main(rng)
        for openings, chance, most in ((ADVERTS, 0.25, 25), (COMMENTS, 0.25, 50), (ASIDES, 0.2, 15), (NOTICES, 0.1, 25)):
            main += some(chance, lambda: _side(rng, openings, most))
        pages.append("<html><body>" + "".join([
            some(0.3, lambda: _side(rng, NOTICES, 30)), some(0.6, lambda: _side(rng, HEADERS)), some(0.7, lambda: _side(rng, MENUS)),
            some(0.4, lambda: _side(rng, ADVERTS, 30)), _element(rng.choice(CONTAINERS), main), some(0.2, lambda: _form(rng)),
            some(0.5, lambda: _side(rng, ASIDES, 25)), some(0.4, lambda: _side(rng, COMMENTS, 60)), some(0.3, lambda: _side(rng, ADVERTS, 25)),
            some(0.8, lambda: _side(rng, FOOTERS, 20))]) + "</body></html>")
    return pages
