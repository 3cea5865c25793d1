"""Generate labelled training pages for the content model by rendering corpus words in random HTML layouts.

Crawled pages are unlabelled, whereas a synthetic page has a known main text. The layouts cover the ways that sites
mark up their sections: semantic tags, descriptive class names, uninformative names, and table cells.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from ratingflow.llm.dom import HINT_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_NEUTRAL_NAMES = "wrap wrapper container inner row col box block grid page site layout item area".split()
_CONTENT_NAMES = HINT_WORDS["content"].split()
_SIGNATURE_TEMPLATES = [
    "<div>{}</div>",
    "<p><b>{}</b></p>",
    "<b>{}</b>",
    '<a href="/">{}</a>',
    "<h4>{}</h4>",
    "",
]
_HEADLINE_TEMPLATE_WEIGHTS = {
    "<h1>{}</h1>": 13,
    "<h2>{}</h2>": 4,
    "<p>{}</p>": 1,
    "<div>{}</div>": 1,
    "": 2,
}
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit".split()

_FragmentFactory = Callable[[], str]


def generate_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page sampled from ``words``. The result is deterministic for a given seed."""
    builder = _PageBuilder(words or _FILLER_WORDS, random.Random(seed))
    return builder.html(), " ".join(builder.main_blocks)


class _PageBuilder:
    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._words = words
        self._dice = rng
        self._serial = 0
        self._headline = ""
        self._semantic, self._named = rng.choice(
            [(0.95, 0.9), (0.9, 0.5), (0.4, 0.9), (0, 0.95), (0, 0.6), (0, 0)]
        )
        self._paragraph_words = rng.choice([8, 20, 40, 40, 70, 120])
        self._aside_words = rng.choice([15, 30, 30, 70])
        self._markup = rng.choice([0.1, 0.25, 0.25, 0.75])

    def html(self) -> str:
        rng = self._dice
        if self._chance(0.08):
            template = rng.choice(
                ["{} ", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<h1>{}</h1>"]
            )
            blocks = self._repeated(
                1, 2, lambda: template.format(self._main(5, is_prose=self._chance(0.5)))
            )
            return (
                self._box("content", blocks, "article") if self._chance(0.3) else blocks
            )
        if self._chance(0.05):
            return self._article(is_boxed=self._chance(0.4))
        # Omit the article only on pages with reliable class hints; otherwise its absence cannot be detected.
        article = self._some(0.85 if self._named > 0.8 else 1, self._article)
        column = (
            self._some(0.15, self._trail) + self._some(0.15, self._advert) + article
        )
        column += self._mixed(
            (0.2, self._advert),
            (0.3, self._teasers),
            (0.45, self._comments),
            (0.1, self._form),
        )
        left = self._some(0.2, self._sidebar)
        right = self._some(0.4, self._sidebar)
        if self._chance(0.25 * (1 - self._semantic)):
            cells = "".join(
                f"<td>{part}</td>" for part in (left, column, right) if part
            )
            middle = f"<table><tr>{cells}</tr></table>"
        else:
            column = (
                self._box("content", column, "main") if self._chance(0.5) else column
            )
            middle = self._wrapped(left + column + right)
        top = self._mixed(
            (0.5, self._header),
            (0.6, self._menu),
            (0.25, self._notice),
            (0.3, self._advert),
        )
        bottom = self._mixed(
            (0.85, self._footer), (0.15, self._notice), (0.1, self._form)
        )
        body = self._wrapped(top + middle + bottom)
        if self._chance(0.12):
            wrapper = rng.choice(["form", 'div class="sidebar-right"'])
            body = f"<{wrapper}>{body}</{wrapper.split()[0]}>"
        title = (
            f"{self._headline} | {self._phrase(1)}"
            if self._chance(0.65)
            else self._phrase(5)
        )
        return f"<!doctype html><html><head><title>{title}</title></head><body>{body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

    def _some(self, probability: float, factory: _FragmentFactory) -> str:
        return factory() if self._chance(probability) else ""

    def _mixed(self, *options: tuple[float, _FragmentFactory]) -> str:
        return "".join(
            self._some(*option) for option in self._dice.sample(options, len(options))
        )

    def _repeated(
        self, min_count: int, max_count: int, factory: _FragmentFactory
    ) -> str:
        return "".join(
            factory() for _ in range(self._dice.randint(min_count, max_count))
        )

    def _name(self, hint: str) -> str:
        return self._dice.choice(HINT_WORDS[hint].split())

    def _box(
        self,
        hint: str,
        inner: str,
        semantic_tag: str | None = None,
        surely_named: bool = False,
    ) -> str:
        """Wrap ``inner`` in a container, applying a semantic tag and a class hint with this page's probabilities."""
        tag = (
            self._chance(self._semantic) and (semantic_tag or _SEMANTIC_TAGS.get(hint))
        ) or "div"
        if not surely_named and not self._chance(
            self._named * (1 if tag == "div" else 0.5)
        ):
            return f"<{tag}>{inner}</{tag}>"
        class_prefix = self._dice.choice(
            _CONTENT_NAMES if self._chance(0.15) else _NEUTRAL_NAMES
        )
        return f'<{tag} class="{class_prefix}-{self._name(hint)}">{inner}</{tag}>'

    def _wrapped(self, inner: str, probability: float = 0.3) -> str:
        while self._chance(probability):
            inner = f"<div>{inner}</div>"
        return inner

    def _text(self, size: float, is_prose: bool) -> str:
        """Generate about ``size`` words, suffixed with a counter so that every block on the page is unique."""
        words = self._dice.choices(
            self._words, k=max(1, round(size * self._dice.lognormvariate(0, 0.7)))
        )
        self._serial += 1
        return (
            " ".join(words)
            + str(self._serial)
            + ("." if self._chance(0.85 if is_prose else 0.15) else "")
        )

    def _phrase(self, size: float) -> str:
        return escape(self._text(size, is_prose=False))

    def _sentence(self, size: float) -> str:
        return escape(self._text(size, is_prose=True))

    def _link(self, size: float = 1.3) -> str:
        return f'<a href="/">{self._phrase(size)}</a>'

    def _links(self, size: float = 1.3) -> str:
        item, wrapper = self._dice.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 3
            + [("{} | ", "<p>{}</p>"), ("{} ", "{}")]
        )
        return wrapper.format(
            self._repeated(2, 9, lambda: item.format(self._link(size)))
        )

    def _heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._dice.randint(2, 4), self._phrase(2))

    def _blurb(self, size: float, prefix: str = "") -> str:
        blurb = f"{prefix}{self._sentence(size)} {self._some(0.35, self._link)}"
        return f"<p>{blurb}</p>" if self._chance(0.5) else blurb

    def _menu(self) -> str:
        return self._box("menu", self._wrapped(self._links()))

    def _trail(self) -> str:
        return self._box(
            "menu",
            self._repeated(1, 3, lambda: f"{self._link()} &gt; ") + self._phrase(2),
        )

    def _header(self) -> str:
        brand_template = self._dice.choice(
            ["<div>{}</div>", "<div>{}</div>", "<h1>{}</h1>"]
        )
        brand = brand_template.format(
            self._link(2) if self._chance(0.6) else self._phrase(2)
        )
        tagline = self._some(0.4, lambda: f"<p>{self._sentence(7)}</p>")
        return self._box(
            "header",
            self._wrapped(
                brand + tagline + self._mixed((0.6, self._menu), (0.2, self._form))
            ),
        )

    def _footer(self) -> str:
        copyright_sign = self._some(0.5, lambda: "&copy; ")
        lines = self._repeated(
            1, 2, lambda: self._blurb(self._dice.choice([6, 12, 35]), copyright_sign)
        )
        return self._box("footer", self._wrapped(self._some(0.5, self._menu) + lines))

    def _notice(self) -> str:
        button = self._some(0.6, lambda: "<button>OK</button>")
        return self._box(
            "notice", self._wrapped(self._blurb(self._aside_words) + button)
        )

    def _advert(self, surely_named: bool = False) -> str:
        inner = (
            self._link(7)
            if self._chance(0.3)
            else self._blurb(self._dice.choice([6, 12, 30]))
        )
        return self._box(
            "advert",
            self._wrapped(inner, 0.15),
            self._dice.choice(["div", "div", "aside"]),
            surely_named,
        )

    def _form(self) -> str:
        fields = self._repeated(
            1, 3, lambda: f"<label>{self._phrase(1.5)}</label> <input>"
        )
        intro = self._some(0.3, self._heading) + self._some(
            0.5, lambda: f"<p>{self._sentence(16)}</p>"
        )
        return self._wrapped(f"<form>{intro}{fields}<button>OK</button></form>")

    def _teasers(self, surely_named: bool = False) -> str:
        def build_teaser() -> str:
            return f"<div><h4>{self._link(6)}</h4><p>{self._sentence(16)}</p></div>"

        entries = (
            self._links(6) if self._chance(0.6) else self._repeated(2, 5, build_teaser)
        )
        return self._box(
            "sidebar", self._some(0.8, self._heading) + entries, None, surely_named
        )

    def _sidebar(self) -> str:
        def build_about() -> str:
            blurbs = self._repeated(1, 2, lambda: self._blurb(self._aside_words))
            return f"<div>{self._some(0.7, self._heading)}{blurbs}</div>"

        widgets = self._mixed(
            (0.7, self._teasers),
            (0.5, build_about),
            (0.3, self._advert),
            (0.2, self._form),
        )
        return self._box("sidebar", widgets or build_about())

    def _comments(self, surely_named: bool = False) -> str:
        rng = self._dice
        size = self._dice.choice([12, 25, 60])
        tag, wrapper = rng.choice(
            [("div", "{}"), ("div", "{}"), ("li", "<ol>{}</ol>"), ("article", "{}")]
        )
        tag = "div" if tag == "article" and not self._semantic else tag
        signature = rng.choice(_SIGNATURE_TEMPLATES)
        body = rng.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "<div>{}</div>",
                '<div class="text"><p>{}</p></div>',
            ]
        )
        class_attr = ' class="comment"' if self._chance(self._named * 0.7) else ""
        # Comments without their own containers look like article text unless the thread has a class hint.
        is_unwrapped = tag == "div" and self._chance(0.3 * self._named)
        comment_template = "{}" if is_unwrapped else f"<{tag}{class_attr}>{{}}</{tag}>"

        def build_comment() -> str:
            return comment_template.format(
                signature.format(self._phrase(2)) + body.format(self._sentence(size))
            )

        thread = self._some(0.7, self._heading) + wrapper.format(
            self._repeated(1, 9, build_comment)
        )
        return self._box(
            "comment",
            thread + self._some(0.3, self._form),
            "section",
            surely_named or is_unwrapped,
        )

    def _main(self, size: float, is_prose: bool = True) -> str:
        """Record a new block of main text and return its HTML, randomly adding links or other inline markup."""
        self.main_blocks.append(self._text(size, is_prose))
        words = escape(self.main_blocks[-1]).split(" ")
        while self._chance(self._markup):
            start = self._dice.randrange(len(words))
            open_tag = self._dice.choice(
                ['a href="/"', 'a href="/"', "b", "em", "span"]
            )
            span = slice(start, start + self._dice.randint(1, 5))
            words[span] = [
                f"<{open_tag}>{' '.join(words[span])}</{open_tag.split()[0]}>"
            ]
        return " ".join(words)

    def _story_block(self, paragraph_template: str) -> str:
        size = self._paragraph_words

        def build_row() -> str:
            return f"<tr>{self._repeated(2, 4, lambda: f'<td>{self._main(1.5, False)}</td>')}</tr>"

        factory_weights = {
            lambda: paragraph_template.format(self._main(size)): 70,
            lambda: paragraph_template.format(self._main(3)): 5,
            lambda: "<h{0}>{1}</h{0}>".format(
                self._dice.randint(2, 3), self._main(4, False)
            ): 7,
            lambda: f'<h2 class="section-header">{self._main(4, False)}</h2>': self._named,
            lambda: f'<p class="{self._name("advert")}">{self._sentence(10)}</p>': self._named,
            lambda: f"<ul>{self._repeated(2, 5, lambda: f'<li>{self._main(size / 5, False)}</li>')}</ul>": 4,
            lambda: f"<blockquote><p>{self._main(size / 2)}</p></blockquote>": 2,
            lambda: f"<pre>{self._main(size / 2, False)}</pre>": 1,
            lambda: f"<figure><img><figcaption>{self._main(8)}</figcaption></figure>": 1.5,
            lambda: f"<table>{self._repeated(2, 3, build_row)}</table>": 1.5,
            lambda: self._advert(surely_named=True): 4 * self._named,
            lambda: self._teasers(surely_named=self._chance(self._named)): 1.5,
            self._form: 0.7,
        }
        return self._dice.choices(
            list(factory_weights), list(factory_weights.values())
        )[0]()

    def _in_parts(self, parts: list[str], tag: str) -> str:
        """Render an article as sibling containers, optionally with boilerplate between them and a shared wrapper."""
        separator_factories = [
            lambda: self._box(
                self._dice.choice(["header", "notice"]),
                self._blurb(12),
                "div",
                surely_named=True,
            ),
            lambda: self._advert(surely_named=True),
            lambda: self._teasers(surely_named=True),
        ]
        separator = self._some(
            0.7 * self._named, self._dice.choice(separator_factories)
        )
        class_attr = self._some(
            0.3 * self._named, lambda: f' class="{self._name("content")}"'
        )
        article = separator.join(f"<{tag}{class_attr}>{part}</{tag}>" for part in parts)
        return (
            self._box("content", article, "article") if self._chance(0.45) else article
        )

    def _article(self, is_boxed: bool = True) -> str:
        rng = self._dice
        [headline_template] = rng.choices(
            list(_HEADLINE_TEMPLATE_WEIGHTS), list(_HEADLINE_TEMPLATE_WEIGHTS.values())
        )
        head = headline_template and headline_template.format(
            self._main(7, is_prose=self._chance(0.2))
        )
        self._headline = headline_template and escape(self.main_blocks[-1])
        head += self._some(
            0.3 * self._named,
            lambda: self._box("meta", self._phrase(4), surely_named=True),
        )
        head = self._box("header", head) if self._chance(0.2) else head

        paragraph_template = rng.choice(
            ["<p>{}</p>"] * 10 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        )
        max_blocks = rng.choice(
            [1, 3, 6, 10, 20] if self._named or self._semantic else [5, 10, 20]
        )

        def build_blocks(limit: int = max_blocks) -> str:
            first = paragraph_template.format(self._main(self._paragraph_words))
            return first + self._repeated(
                limit // 5, limit - 1, lambda: self._story_block(paragraph_template)
            )

        tag = rng.choice(["section", "div"])
        if is_boxed and self._chance(0.22):
            sizes = rng.choice(
                [
                    (max_blocks, max_blocks),
                    (max_blocks, 2),
                    (max_blocks, 2),
                    (2, max_blocks),
                    (3, max_blocks, 3),
                ]
            )
            first, *rest = map(build_blocks, sizes)
            return self._in_parts([head + first, *rest], tag)
        if is_boxed and self._chance(0.06 * (1 - self._semantic)):
            return f"<table><tr><td>{head}</td></tr><tr><td>{build_blocks()}</td></tr></table>"
        body = (
            self._repeated(2, 3, lambda: f"<{tag}>{build_blocks()}</{tag}>")
            if self._chance(0.15)
            else build_blocks()
        )
        if not is_boxed:
            return head + body
        body = self._box("content", body) if self._chance(0.35) else body
        tail = self._mixed(
            (0.25, lambda: self._box("meta", self._links())),
            (0.15 * self._semantic, lambda: f"<footer>{self._blurb(10)}</footer>"),
            (
                0.12 * self._named,
                lambda: self._box("notice", self._blurb(25), surely_named=True),
            ),
            (0.12 * self._named, lambda: self._comments(surely_named=True)),
        )
        if self._chance(0.08):
            return head + self._box("content", body + tail, "article")
        if self._chance(0.35):
            return "<{0}>{1}</{0}>".format(
                rng.choice(["article", "div"]), head + body + tail
            )
        return self._wrapped(self._box("content", head + body + tail, "article"), 0.2)
