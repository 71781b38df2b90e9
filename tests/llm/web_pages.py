"""Synthetic HTML pages with varied layouts, where no tag or class name distinguishes the article from boilerplate."""

import random

from tests.llm.corpora import prose


def anonymous_page(seed: int) -> tuple[str, list[str]]:
    """Generate a page and return its HTML and the article's text blocks."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            prose(rng.getrandbits(32), rng.randint(min_words, max_words)).split()
        )

    def make_div(*children: str) -> str:
        return f'<div class="c{rng.randrange(999)}">{"".join(children)}</div>'

    def maybe_include(fragment: str) -> str:
        return fragment * (rng.random() < 0.6)

    def make_links() -> str:
        items = "".join(
            f'<li><a href="/">{make_text(1, 6)}</a></li>'
            for _ in range(rng.randint(3, 9))
        )
        return f"<ul>{items}</ul>"

    def make_comment() -> str:
        return f'<div class="k"><div><a href="/">{make_text(1, 1)}</a> <span>3 May</span></div><p>{make_text(5, 60)}</p></div>'

    title = make_text(4, 9)
    paragraphs = [
        make_text(1, rng.choice((8, 60, 150))) for _ in range(rng.randint(1, 10))
    ]
    paragraphs.insert(rng.randint(0, len(paragraphs)), make_text(40, 100))
    heading = f"<h1>{title}</h1>"
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    article = rng.choice(
        (
            make_div(heading, body),
            make_div(heading, make_div(body)),
            make_div(heading) + make_div(body),
        )
    )
    comments = maybe_include(
        make_div(
            "<h3>Comments</h3>", *(make_comment() for _ in range(rng.randint(1, 8)))
        )
    )
    header = make_div(rng.choice((make_div("Site"), "<h1>Site</h1>")), make_links())
    header += maybe_include(make_div(f"<p>{make_text(15, 35)}</p><button>OK</button>"))
    sidebar = maybe_include(
        make_div(
            f"<h3>{make_text(1, 2)}</h3>",
            make_links(),
            maybe_include(f"<p>{make_text(10, 40)}</p>"),
        )
    )
    content = rng.choice(
        (
            make_div(make_div(article, comments), sidebar),
            make_div(sidebar, article, comments),
            article + sidebar + comments,
        )
    )
    page = header + content + make_div(make_links(), f"<p>{make_text(5, 25)}</p>")
    return f"<html><body>{rng.choice((page, make_div(page)))}</body></html>", [
        title,
        *paragraphs,
    ]
