"""Generate synthetic training pages with labelled main text, in common site layouts.

Crawled pages are unlabelled, and training on those with clear HTML landmarks does not generalize to
those without. Synthetic pages fill the gap by rendering the same components with semantic tags,
class names or neither. The text is placeholder, since the model only uses lengths and structure.
"""

from collections.abc import Callable
from random import Random

from floorboard.llm.dom import LABEL_ATTRIBUTE, HINT_KEYWORDS

_LANDMARKS = {
    "menu": "nav",
    "masthead": "header",
    "footer": "footer",
    "sidebar": "aside",
}


def generate_synthetic_page(seed: int) -> str:
    """Generate a random HTML page with its main text labelled by ``LABEL_ATTRIBUTE``."""
    return _LayoutGenerator(Random(seed)).page()


def _render_element(
    tag: str, *content: str, name: str = "", main: bool | None = None
) -> str:
    label_attr = "" if main is None else f' {LABEL_ATTRIBUTE}="{main:d}"'
    return f'<{tag} class="{name}"{label_attr}>{"".join(content)}</{tag}>'


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._has_landmarks = self._chance(0.55)
        self._has_names = self._chance(0.7)
        self._crowding = rng.choice([0.2, 0.6, 1, 1])

    def page(self) -> str:
        top = self._some(
            self._notice, self._masthead, self._menu, self._menu, self._advert
        )
        after_article = self._some(
            self._actions, self._sidebar, self._advert, self._comments
        )
        column = [self._article(), *after_article]
        if self._chance(0.5):
            tag = "main" if self._has_landmarks and self._chance(0.6) else "div"
            column = [
                _render_element(
                    tag, *column, name=self._name("content") * self._chance(0.5)
                )
            ]
        middle = [
            *self._some(self._sidebar, chance=0.2),
            *column,
            *self._some(self._sidebar),
        ]
        if not self._has_landmarks and self._chance(0.2):
            middle = [
                _render_element(
                    "table",
                    _render_element(
                        "tr", *[_render_element("td", cell) for cell in middle]
                    ),
                )
            ]
        body = "".join(
            [*top, *middle, *self._some(self._footer, self._notice, chance=0.7)]
        )
        for _ in range(self._random.choice([0, 0, 1, 2])):
            misleading_class = self._name(
                self._random.choice(list(HINT_KEYWORDS))
            ) * self._chance(0.25)
            body = _render_element(
                "form" if self._chance(0.05) else "div", body, name=misleading_class
            )
        return _render_element("body", body, main=True)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *renderers: Callable[[], str], chance: float = 0.45) -> list[str]:
        return [
            render() for render in renderers if self._chance(chance * self._crowding)
        ]

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> list[str]:
        return [render() for _ in range(self._random.randint(min_count, max_count))]

    def _words(self, min_words: int, max_words: int) -> str:
        count = min_words * (max_words / min_words) ** self._random.random()
        return ("lorem " * (int(count) + 1))[: max(round(6 * count) - 4, 1)]

    def _name(self, hint: str) -> str:
        return (
            self._random.choice(HINT_KEYWORDS[hint].split()) if self._has_names else ""
        )

    def _link(self, max_words: int = 3) -> str:
        return _render_element("a", self._words(1, max_words))

    def _links(self, max_words: int) -> str:
        if self._chance(0.25):
            return " ".join(self._several(lambda: self._link(max_words), 2, 6))
        return _render_element(
            "ul",
            *self._several(lambda: _render_element("li", self._link(max_words)), 2, 6),
        )

    def _line(self, max_words: int) -> str:
        line = self._words(2, max_words) + self._link() * self._chance(0.3)
        return _render_element("p", line) if self._chance(0.5) else line

    def _clutter(self, hint: str, *content: str) -> str:
        tag = _LANDMARKS.get(hint, "div") if self._has_landmarks else "div"
        name = self._name(hint) if tag == "div" or self._chance(0.4) else ""
        if name and self._chance(0.15):
            name = f"{self._name('content')}-{name}"
        if self._chance(0.2):
            content = (
                _render_element(
                    "div", *content, name=self._name("content") * self._chance(0.4)
                ),
            )
        return _render_element(tag, *content, name=name, main=False)

    def _notice(self) -> str:
        return self._clutter("notice", self._line(60))

    def _advert(self) -> str:
        return self._clutter("advert", self._line(40))

    def _menu(self) -> str:
        return self._clutter("menu", self._links(3))

    def _masthead(self) -> str:
        title = self._link() if self._chance(0.6) else self._words(1, 5)
        brand = _render_element(self._random.choice(["div", "div", "h1", "h2"]), title)
        return self._clutter(
            "masthead", brand, *self._some(lambda: self._line(10), self._menu)
        )

    def _footer(self) -> str:
        return self._clutter(
            "footer", *self._some(lambda: self._links(3)), self._line(50)
        )

    def _sidebar(self) -> str:
        renderers = (self._heading, lambda: self._line(90), lambda: self._links(9))
        return self._clutter("sidebar", *self._some(*renderers, chance=0.7))

    def _actions(self) -> str:
        if self._chance(0.5):
            return _render_element("form", self._line(25), main=False)
        return self._clutter(
            "action", self._links(2) if self._chance(0.6) else self._line(25)
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._has_landmarks else "div"]
        )
        name = self._name("comment") * self._chance(0.7)
        has_author = self._chance(0.7)

        def render_comment() -> str:
            author = (
                _render_element("div", self._link(2), self._words(1, 4)) * has_author
            )
            return _render_element(
                tag, author, *self._several(lambda: self._line(120), 1, 2), name=name
            )

        return self._clutter(
            "comment", *self._some(self._heading), *self._several(render_comment, 1, 5)
        )

    def _heading(self) -> str:
        return _render_element("h2", self._words(1, 9))

    def _paragraph(self) -> str:
        link_suffix = self._link(6) + self._words(1, 30) if self._chance(0.25) else ""
        return _render_element(
            "p", self._words(*self._random.choice([(1, 40), (20, 300)])), link_suffix
        )

    def _insert(self) -> str:
        def render_item(tag: str, max_words: int) -> str:
            return _render_element(
                tag, self._words(1, max_words), self._link() * self._chance(0.15)
            )

        def render_row() -> str:
            return _render_element(
                "tr", *self._several(lambda: render_item("td", 6), 2, 3)
            )

        return self._random.choice(
            [
                self._heading,
                self._heading,
                lambda: _render_element(
                    "ul", *self._several(lambda: render_item("li", 25), 2, 5)
                ),
                lambda: _render_element("table", *self._several(render_row, 1, 3)),
                lambda: _render_element("blockquote", self._line(60)),
                lambda: _render_element("figure", render_item("figcaption", 20)),
                lambda: _render_element(
                    "section", self._heading(), *self._several(self._paragraph, 1, 3)
                ),
                lambda: render_item("div", 200),
                lambda: self._words(5, 200),
            ]
        )()

    def _article(self) -> str:
        blocks = self._several(self._paragraph, 1, self._random.choice([2, 6, 16]))
        extra_blocks = self._several(self._insert, 0, 3)
        if self._has_names:
            extra_blocks += self._some(
                self._advert, self._notice, self._actions, chance=0.2
            )
        if self._has_names or self._has_landmarks:
            extra_blocks += self._some(self._sidebar, self._menu, chance=0.15)
        for block in extra_blocks:
            blocks.insert(self._random.randint(0, len(blocks)), block)
        if self._chance(0.3):
            blocks = [_render_element("div", *blocks, name=self._name("content"))]
        if self._has_names:
            blocks += self._some(self._footer, self._comments, chance=0.15)

        headline = _render_element("h1", self._words(1, 14)) * self._chance(0.9)
        if self._has_landmarks and self._chance(0.25):
            headline = _render_element(
                "header", headline, name=self._name("masthead") * self._chance(0.5)
            )
        if self._chance(0.15):
            return "".join([headline, *blocks])
        is_article = self._has_landmarks and self._chance(0.85)
        name = self._name("content") * self._chance(0.5 if is_article else 0.85)
        return _render_element(
            "article" if is_article else "div", headline, *blocks, name=name
        )
