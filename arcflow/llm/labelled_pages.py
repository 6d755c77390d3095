"""Made-up web pages with their main text marked, to train the extraction of main text.

Each page puts an article of varied make among the parts that surround articles on the web.  The
attribute ``data-main`` marks the elements whose text belongs to the article.  Words are random:
the model learns from structure, names and lengths, never from what a text says.
"""

from __future__ import annotations

from random import Random

#: Elements that hold an article, with their class names.
ARTICLES = """article; article post; article entry; main; main content; div content; div article body;
div post content; div entry content; div story; div main text; section article; section post; div text;
div page body; td content; div""".replace("\n", " ").split("; ")
#: Elements around an article, with their class names, by what they hold.
LINKS = """nav; nav menu; ul menu; div nav; div navigation; div navbar; div breadcrumb; div breadcrumbs;
div related; div related posts; aside related; div share; div social; div sharing; div tags; div pagination;
div toolbar; section recommended; div links; ul nav; footer; footer links; header; header menu; div widget;
aside sidebar; div sidebar; div topbar; div toc""".replace("\n", " ").split("; ")
TEXTS = """div ad; div ads; div advert; div advertisement; aside ad; section sponsored; div sponsor; div promo;
div banner; aside promo; div cookie notice; div cookie consent; div notice; div alert; div popup; div modal;
div newsletter; div subscribe; div disclaimer; div copyright; div legal; div privacy; div gdpr; footer;
footer footer; div footer; header; header header; div header; div masthead; aside; aside sidebar; div sidebar;
aside about; div author bio; div widget; div paywall; div login; p copyright; p ad; p notice;
div hidden""".replace("\n", " ").split("; ")
REPLIES = """div comments; section comments; div comment list; ol comments; ul comments; section discussion;
div responses; div replies; div disqus thread; aside comments; section reviews; div reader comments""".replace(
    "\n", " "
).split("; ")


def _opened(rng: Random, kind: str, extra: str = "") -> tuple[str, str]:
    """Start and end tag of an element given as its name and class words."""
    name, *words = kind.split()
    mark = rng.choice("-_ ").join(words)
    attribute = f' {rng.choice(("class", "class", "id"))}="{mark}"' if words else ""
    return f"<{name}{attribute}{extra}>", f"</{name}>"


def _words(rng: Random, least: int, most: int) -> str:
    return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(least, most)))


def _sentences(rng: Random) -> str:
    """A paragraph: mostly sentences of any number, with some links and emphasis in between."""
    out = _words(rng, *rng.choice(((1, 3), (3, 12), (10, 40), (40, 150))))
    if rng.random() < 0.2:
        out += f' <a href="/x">{_words(rng, 1, 4)}</a> {_words(rng, 1, 9)}'
    if rng.random() < 0.2:
        out = f"<b>{out}</b>"
    return out + rng.choice((".", ".", ".", ".", "!", "?", ":", ""))


def _around(rng: Random) -> str:
    """One part that doesn't belong to the article."""
    choice = rng.random()
    if choice < 0.45:
        start, end = _opened(rng, rng.choice(LINKS))
        links = [f'<a href="/x">{_words(rng, 1, 5)}</a>' for _ in range(rng.randint(1, 9))]
        if "<ul" in start or rng.random() < 0.6:
            items = "".join(f"<li>{link}</li>" for link in links)
            return start + (items if "<ul" in start else f"<ul>{items}</ul>") + end
        return start + rng.choice((" ", " | ", "<br>")).join(links) + end
    if choice < 0.8:
        start, end = _opened(rng, rng.choice(TEXTS))
        text = _sentences(rng)
        return start + (f"<p>{text}</p>" if rng.random() < 0.4 and "<p" not in start else text) + end
    if choice < 0.9:
        start, end = _opened(rng, rng.choice(REPLIES))
        inner, close = _opened(rng, rng.choice(("div comment", "li comment", "article comment", "div")))
        return start + "".join(
            f"{inner}<p>{_sentences(rng)}</p>{close}" for _ in range(rng.randint(1, 5))
        ) + end
    field = rng.choice(("<input>", "<button>x</button>", f"<label>{_words(rng, 1, 4)}</label><input>"))
    return f"<form><p>{_words(rng, 1, 12)}</p>{field}</form>"


def _article(rng: Random) -> str:
    start, end = _opened(rng, rng.choice(ARTICLES))
    parts = [f"<h1 data-main>{_words(rng, 1, 14)}{rng.choice(('', '.'))}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.8:
            parts.append(f"<p data-main>{_sentences(rng)}</p>")
        elif kind < 0.86:
            parts.append(f"<{(name := rng.choice(('h2', 'h3')))} data-main>{_words(rng, 1, 9)}</{name}>")
        elif kind < 0.91:
            items = "".join(f"<li data-main>{_sentences(rng)}</li>" for _ in range(rng.randint(1, 6)))
            parts.append(f"<ul>{items}</ul>")
        elif kind < 0.94:
            name = rng.choice(("blockquote", "pre", "figcaption", "div"))
            parts.append(f"<{name} data-main>{_sentences(rng)}</{name}>")
        elif kind < 0.96:
            cells = "".join(f"<td data-main>{_words(rng, 1, 5)}</td>" for _ in range(3))
            parts.append(f"<table><tr>{cells}</tr></table>")
        else:
            parts.append(_around(rng))
    if rng.random() < 0.05:
        return start.replace(">", " data-main>", 1) + _sentences(rng) + "<br>" + _sentences(rng) + end
    return start + "".join(parts) + end


def pages(count: int, seed: int = 0) -> list[str]:
    """``count`` made-up pages; equal seeds give equal pages."""
    rng = Random(seed)
    out = []
    for _ in range(count):
        parts = [_around(rng) for _ in range(rng.randint(1, 7))]
        parts.insert(rng.randint(0, len(parts)), _article(rng))
        body = "".join(parts)
        for _ in range(rng.choice((0, 0, 1, 2))):
            start, end = _opened(rng, rng.choice(("div", "div wrapper", "div container", "div page", "div row")))
            body = start + body + end
        out.append(f"<body>{body}</body>")
    return out
