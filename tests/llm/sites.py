"""Hand-written synthetic HTML templates for rendering test pages from an article of any length.

They share no code with the layouts that the content model is trained on.
"""

import random
from html import escape

TEMPLATES = {
    "nameless, no headline": "<div>{menu}</div><div>{offer}</div><div><p>{title}</p>{story}</div><div>{print}</div>",
    "nameless, bold headline": (
        "<div>{menu}</div><div><div><div><b>{title}</b></div>{story}</div><div>{teasers}</div></div><div>{print}</div>"
    ),
    "nameless, in two boxes": (
        "<div>{menu}</div><div><div><h1>{title}</h1>{first}</div><div>{rest}</div></div><div>{print}</div>"
    ),
    "two boxes around an advert": (
        '<nav>{menu}</nav><div><h1>{title}</h1>{first}</div><div class="ad">{offer}</div><div>{rest}</div>'
        "<footer>{print}</footer>"
    ),
    "lead and body": (
        '<div id="menu">{menu}</div><div class="a1"><h1>{title}</h1><div class="a2">{first}</div>'
        '<div class="a3">{rest}</div></div><div id="comments">{comments}</div><div id="footer">{print}</div>'
    ),
    "blog theme": (
        '<div id="page"><header class="site-header">{menu}</header><div id="primary"><main><article class="post">'
        '<header class="entry-header"><h1>{title}</h1></header><div class="entry-content">{story}</div></article>'
        '<div class="comments-area">{comments}</div></main></div><aside class="widget-area">{about}{teasers}</aside>'
        '<footer id="colophon">{print}</footer></div>'
    ),
    "roles": (
        '<div role="navigation">{menu}</div><div role="dialog">{about}<button>OK</button></div>'
        '<div role="main"><h2>{title}</h2>{story}</div><div role="complementary">{about}</div>'
        '<div role="contentinfo">{print}</div>'
    ),
    "nested tables": (
        "<table><tr><td colspan=2>{menu}<tr><td>{teasers}<td><table><tr><td><h2>{title}</h2><tr><td>{story}</table>"
        "<tr><td colspan=2><small>{print}</small></table>"
    ),
    "utility classes": (
        '<div class="flex p-4">{menu}</div><div class="grid"><div class="mx-auto"><div class="font-bold">{title}</div>'
        '<div class="mt-2">{story}</div></div><div class="w-64">{teasers}</div></div><div class="py-8">{print}</div>'
    ),
    "sections": (
        "<header>{menu}</header><section><h1>{title}</h1>{first}</section><aside>{offer}</aside>"
        '<section>{rest}</section><section class="responses">{comments}</section><footer>{print}</footer>'
    ),
    "two named parts": (
        '<div class="topbar">{menu}</div><div class="story-part"><h2>{title}</h2>{first}</div>'
        '<div class="related">{teasers}</div><div class="story-part">{rest}</div><div class="legal">{print}</div>'
    ),
    "loose in the body": (
        '<ul class="nav">{menu}</ul><div class="cookie">{about}</div><h1>{title}</h1>{story}'
        '<div class="comments">{comments}</div><p class="copyright">{print}</p>'
    ),
}


def render_page(template: str, blocks: list[str], rng: random.Random) -> str:
    """Render a page with ``blocks`` as its main content, headline first. Boilerplate is sampled from the same words."""
    words = " ".join(blocks).split()

    def sample_words(min_words: int, max_words: int) -> str:
        return escape(" ".join(rng.choices(words, k=rng.randint(min_words, max_words))))

    def render_links(min_words: int, max_words: int) -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/">{sample_words(min_words, max_words)}</a></li>'
                for _ in range(5)
            )
            + "</ul>"
        )

    title = escape(blocks[0])
    paragraphs = [f"<p>{escape(block)}</p>" for block in blocks[1:]]
    split_index = rng.randint(1, max(1, len(paragraphs) - 1))
    comments = (
        f"<div><b>{sample_words(1, 2)}</b><p>{sample_words(5, 60)}.</p></div>"
        for _ in range(rng.randint(1, 6))
    )
    parts = {
        "title": title,
        "story": "".join(paragraphs),
        "first": "".join(paragraphs[:split_index]),
        "rest": "".join(paragraphs[split_index:]),
        "menu": render_links(1, 1),
        "teasers": f"<h3>{sample_words(1, 2)}</h3>{render_links(4, 8)}",
        "offer": sample_words(4, 14) + ".",
        "about": f"<p>{sample_words(15, 40)}.</p>",
        "comments": "".join(comments),
        "print": f"&copy; example.org &middot; {sample_words(4, 16)}.",
    }
    return f"<html><head><title>{title}</title></head><body>{template.format(**parts)}</body></html>"
