"""Render an article in random page layouts, so that a model generalises beyond the sites it was trained on.

Page sections are marked by semantic tags, by class names, or not at all. Boilerplate text is sampled
from the article's own words, so the model cannot distinguish the two by vocabulary.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from downdraft.llm.dom import HINTS

_SEMANTIC_TAGS = {"menu": "nav", "side": "aside", "comments": "section"}
_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor ut labore et dolore aliqua."


class SyntheticLayout:
    def __init__(self, blocks: Sequence[str], seed: int):
        """``blocks`` holds the article's headline and paragraphs. If it is empty, placeholder text is used."""
        self._random = random.Random(seed)
        self._words = escape(" ".join(blocks) or _FILLER).split()
        self._blocks = [escape(block) for block in blocks]
        if not blocks:
            self._blocks = [
                self._phrase(10),
                *(self._phrase(120) for _ in range(self._random.randint(1, 14))),
            ]
        self.blocks = list(blocks or self._blocks)
        self._semantic, self._named = self._random.choice(
            [(0.9, 0.8), (0.5, 0.9), (0, 1), (0, 0.9), (0.9, 0), (0, 0)]
        )

    def html(self) -> str:
        main_column = self._some(self._menu, self._advert) + self._article()
        main_column += self._some(
            self._comments, self._comments, self._teasers, self._form, self._advert
        )
        columns = [
            (
                self._wrap(main_column, "main", "content")
                if self._chance(0.6)
                else main_column
            ),
            self._some(self._sidebar),
        ]
        self._random.shuffle(columns)
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        page = self._some(
            self._notice, self._header, self._menu, self._advert
        ) + self._nested("".join(columns))
        page = self._nested(page + self._some(self._footer, self._footer, self._notice))
        if self._chance(0.1):
            page = self._random.choice(
                ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
            ).format(page)
        return f"<html><body>{page}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(0.45))

    def _times(self, max_repeats: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_repeats)))

    def _wrap(self, inner_html: str, tag: str, hint: str) -> str:
        tag = tag if self._chance(self._semantic) else "div"
        class_name = (
            self._random.choice(HINTS[hint].split())
            if self._chance(self._named)
            else "box"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _part(self, inner_html: str, hint: str) -> str:
        return self._wrap(inner_html, _SEMANTIC_TAGS.get(hint, "div"), hint)

    def _nested(self, inner_html: str) -> str:
        return (
            self._nested(f"<div>{inner_html}</div>")
            if self._chance(0.3)
            else inner_html
        )

    def _phrase(self, max_words: int) -> str:
        phrase = " ".join(
            self._random.choices(self._words, k=self._random.randint(1, max_words))
        )
        return f"{phrase} {phrase}" if phrase in self._blocks else phrase

    def _prose(self, max_words: int) -> str:
        return self._random.choice(
            ["{}.", "<p>{}.</p>", "<p>{}.</p>", "<div>{}</div>"]
        ).format(self._phrase(max_words))

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._phrase(max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._times(8, lambda: self._link(max_words))
        return f"<ul>{self._times(8, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _heading(self) -> str:
        return f"<h3>{self._phrase(4)}</h3>"

    def _menu(self) -> str:
        return self._part(self._links(2), "menu")

    def _header(self) -> str:
        title_template = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
        )
        site_name = self._link() if self._chance(0.5) else self._phrase(3)
        return self._wrap(
            title_template.format(site_name)
            + self._some(lambda: self._prose(10), self._menu),
            "header",
            "frame",
        )

    def _footer(self) -> str:
        return self._wrap(
            self._times(2, lambda: self._prose(30)) + self._some(self._menu),
            "footer",
            "frame",
        )

    def _advert(self) -> str:
        return self._part(self._prose(30) + self._some(self._link), "advert")

    def _notice(self) -> str:
        return self._part(self._prose(50) + self._some(self._link), "notice")

    def _form(self) -> str:
        return f"<form>{self._some(self._heading, lambda: self._prose(25))}<label>{self._phrase(3)}</label></form>"

    def _teasers(self) -> str:
        with_summaries = self._times(
            4, lambda: f"<div><h4>{self._link(8)}</h4>{self._prose(25)}</div>"
        )
        return self._part(
            self._some(self._heading)
            + self._random.choice([self._links(9), with_summaries]),
            "side",
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            self._heading, lambda: self._prose(60), self._advert, self._form
        )
        return self._part(widgets + self._some(self._teasers, self._teasers), "side")

    def _comments(self) -> str:
        def render_comment() -> str:
            author = (
                f"<div>{self._link() if self._chance(0.5) else self._phrase(3)}</div>"
            )
            return self._wrap(
                author + self._times(2, lambda: self._prose(90)), "article", "comments"
            )

        return self._part(
            self._some(self._heading)
            + self._times(5, render_comment)
            + self._some(self._form),
            "comments",
        )

    def _inset(self) -> str:
        """Render in-article boilerplate that can only be identified by its own markup."""
        class_name = self._random.choice(
            HINTS[self._random.choice(["advert", "notice", "side", "comments"])].split()
        )
        tag = self._random.choice(
            [
                "aside",
                "footer",
                "nav",
                *(f'{tag} class="{class_name}"' for tag in ("div", "div", "p")),
            ]
        )
        inner_html = (
            self._phrase(30)
            if tag.startswith("p")
            else self._random.choice([self._prose(60), self._links(4)])
        )
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def _paragraph(self, block: str, default_template: str) -> str:
        words = block.split(" ")
        if self._chance(0.2):
            link_start = self._random.randrange(len(words))
            words[link_start : link_start + 3] = [
                f'<a href="/">{" ".join(words[link_start : link_start + 3])}</a>'
            ]
        alt_templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<blockquote>{}</blockquote>",
            "<ul><li>{}</li></ul>",
        ]
        alt_templates += [
            "<table><tr><td>{}</td></tr></table>",
            *["<h2>{}</h2>"] * (4 if len(words) < 20 else 1),
        ]
        return (
            self._random.choice(alt_templates)
            if self._chance(0.2)
            else default_template
        ).format(" ".join(words))

    def _article(self) -> str:
        has_headline = self._chance(0.85)
        default_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"]
        )
        parts = [
            self._paragraph(block, default_template)
            for block in self._blocks[has_headline:]
        ]
        parts = [part + self._inset() if self._chance(0.1) else part for part in parts]
        if self._chance(0.2):
            parts = [
                f"<section>{''.join(parts[i : i + 3])}</section>"
                for i in range(0, len(parts), 3)
            ]
        body = (
            self._wrap("".join(parts), "div", "content")
            if self._chance(0.4)
            else "".join(parts)
        )
        headline = f"<h1>{self._blocks[0]}</h1>" if has_headline else ""
        if self._chance(0.15):
            headline = self._wrap(headline, "header", "frame")
        if self._chance(0.1):
            return self._nested(
                f"<div>{headline}{self._wrap(body, 'article', 'content')}</div>"
            )
        return self._nested(
            self._wrap(headline + body + self._some(self._inset), "article", "content")
        )
