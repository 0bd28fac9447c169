"""Generate training data for the extractor without manual labelling.

Pages with an `<article>` element are labelled from their markup. So that the model generalises to
pages without one, text is also rendered into synthetic pages with other common layouts and known labels.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from html import escape
from typing import NamedTuple

from gaugeline.llm.html_blocks import (
    ARTICLE,
    CONTENT_WORDS,
    BOILERPLATE_ROLES,
    Element,
    parse_blocks,
)

NUM_SYNTHETIC_PAGES = 800

_FILLER_TEXT = "This sentence stands in for prose where the pages have none."
_INSERTED_ROLES = ("menu", "footer", "sidebar", "notice", "advert", "form", "comments")

# Common boilerplate phrases, by role.
_BOILERPLATE_PHRASES = {
    "footer": ("© All rights reserved.", "Copyright", "Privacy policy"),
    "notice": (
        "We use cookies to improve this site.",
        "By continuing you accept our privacy policy.",
    ),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe to our newsletter", "Sign in"),
    "comments": ("Comments", "Leave a reply"),
}


class LabelledPage(NamedTuple):
    """A page and its main text, one block per line."""

    html: str
    text: str


def label_pages(
    pages: Sequence[str], layouts: int = NUM_SYNTHETIC_PAGES, seed: int = 0
) -> Iterator[LabelledPage]:
    """Yield the pages that have an `<article>`, then `layouts` synthetic pages built from the text of all pages."""
    passages = []
    for html in pages:
        blocks = parse_blocks(html)
        passages += [block.text for block in blocks if not block.element.roles]
        if article_lines := [
            block.text for block in blocks if _is_article(block.element)
        ]:
            yield LabelledPage(html, "\n".join(article_lines))
    rng = random.Random(seed)
    passages += [" ".join([_FILLER_TEXT] * count) for count in (1, 2, 4, 8)]
    for _ in range(layouts):
        yield _SyntheticPage(rng, passages).page()


def _is_article(element: Element) -> bool:
    """Return whether the element is non-boilerplate `<article>` content. An `<h1>` in the article's header counts."""
    return element.mark == ARTICLE and element.roles <= (
        {"header"} if element.tag == "h1" else set()
    )


class _SyntheticPage:
    """Builds one random page whose sections are marked by semantic tags, class names or neither."""

    def __init__(self, rng: random.Random, passages: Sequence[str]) -> None:
        self._chance = rng
        self._passages = passages
        self._style = rng.choice(["tags", "tags", "names", "names", "bare"])
        content_div = f'<div class="{rng.choice(CONTENT_WORDS)}">{{}}</div>'
        wrappers_by_style = {
            "tags": ["<article>{}</article>"] * 4
            + ["<main>{}</main>", content_div, "<section>{}</section>", "{}"],
            "names": [content_div] * 3 + ["<div>{}</div>", "{}"],
            "bare": ["<div>{}</div>"] * 4 + ["{}"],
        }
        self._frame = rng.choice(wrappers_by_style[self._style])
        self._lines: list[str] = []

    def page(self) -> LabelledPage:
        top = self._some("notice", "header", "menu", "advert")
        bottom = self._some("form", "menu", "footer", "notice")
        left = self._some("sidebar", share=0.2)
        right = self._some("sidebar", "advert")
        middle = (
            self._article()
            + self._teasers()
            + self._some("advert", "comments", share=0.35)
        )
        col_layouts = [
            "{}{}{}",
            "<div>{}<div>{}</div>{}</div>",
            "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>",
        ]
        if self._style != "bare":
            col_layouts += [
                "{}<main>{}</main>{}",
                "<main>{}{}{}</main>",
                '<div id="content">{}{}{}</div>',
            ]
        row_layouts = ["{}{}{}"] * 3 + [
            "<div>{}{}{}</div>",
            "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>",
        ]
        body = self._chance.choice(row_layouts).format(
            top, self._chance.choice(col_layouts).format(left, middle, right), bottom
        )
        return LabelledPage(f"<html><body>{body}</body></html>", "\n".join(self._lines))

    def _article(self) -> str:
        rng = self._chance
        title = f"<h1>{self._main(8)}</h1>" if rng.random() < 0.85 else ""
        if self._frame.startswith("<article>") and rng.random() < 0.3:
            title = f"<header>{title}</header>"
        paragraph_template = rng.choice(["<p>{}</p>"] * 4 + ["{}<br>", "<div>{}</div>"])
        sections = []
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            parts = [
                self._passage(paragraph_template) for _ in range(rng.randint(1, 8))
            ]
            if self._style != "bare":
                boilerplate = (
                    self._furniture(role, self._style)
                    for role in _INSERTED_ROLES
                    if rng.random() < 0.06
                )
                parts.insert(rng.randint(0, len(parts)), "".join(boilerplate))
            sections.append("".join(parts))
        section_template = (
            "{}"
            if self._frame == "{}"
            else rng.choice(["{}", "{}", "<section>{}</section>", "<div>{}</div>"])
        )
        body = "".join(map(section_template.format, sections))
        if self._frame.startswith("<div") and rng.random() < 0.25:
            return f"<div>{title}{self._frame.format(body)}</div>"
        return self._frame.format(title + body)

    def _teasers(self) -> str:
        """Occasionally render links to other articles, each in its own `<article>` element."""
        count = (
            self._chance.choice([0, 0, 0, 0, 2, 4])
            if self._frame.startswith("<article>")
            else 0
        )
        template = "<article><h3><a>{}</a></h3><p>{}</p></article>"
        return f"<div>{''.join(template.format(self._other(6), self._other(30)) for _ in range(count))}</div>"

    def _passage(self, paragraph_template: str) -> str:
        block_types = [
            (paragraph_template, None, 20),
            ("<h2>{}</h2>", 5, 2),
            ("<h3>{}</h3>", 5, 1),
            ("<ul><li>{}</li><li>{}</li></ul>", 12, 1),
            ("<ol><li>{}</li><li>{}</li></ol>", None, 0.5),
            ("<table><tr><th>{}</th><td>{}</td></tr></table>", 3, 0.5),
            ("<dl><dt>{}</dt><dd>{}</dd></dl>", 6, 0.3),
            ("<blockquote>{}</blockquote>", None, 1),
            ("<pre>{}</pre>", None, 0.5),
            ("<figure><figcaption>{}</figcaption></figure>", 8, 0.5),
            ("<p><a>{}</a></p>", 6, 0.3),
        ]
        template, max_words, _ = self._chance.choices(
            block_types, [weight for _, _, weight in block_types]
        )[0]
        return template.format(
            *(self._main(max_words) for _ in range(template.count("{}")))
        )

    def _some(self, *roles: str, share: float = 0.6) -> str:
        """Render boilerplate for each role with probability `share`. Some is left unmarked in every page style."""
        sampled_roles = [role for role in roles if self._chance.random() < share]
        return "".join(
            self._furniture(
                role, "bare" if self._chance.random() < 0.2 else self._style
            )
            for role in sampled_roles
        )

    def _furniture(self, role: str, style: str) -> str:
        rng = self._chance
        links = [
            f"<a>{self._other(2 if role == 'menu' else 6)}</a>"
            for _ in range(rng.randint(2, 6))
        ]
        links_html = rng.choice(
            [" | ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>"]
        )
        phrase = rng.choice([*_BOILERPLATE_PHRASES.get(role, ()), self._other(3)])
        prose = self._other(rng.choice([12, 30, 30 if style == "bare" else None]))
        comment = f"<div><b>{self._other(2)}</b><p>{prose}</p></div>"
        variants = {
            "menu": [links_html],
            "header": [
                f"<h1><a>{phrase}</a></h1>{links_html}",
                f"<h1>{phrase}</h1><p>{self._other(8)}</p>",
                phrase,
            ],
            "sidebar": [
                f"<h3>{phrase}</h3>{links_html}",
                f"<h2>{phrase}</h2><p>{prose}</p>",
            ],
            "comments": [f"<h3>{phrase}</h3>" + comment * rng.randint(1, 4)],
        }.get(
            role,
            [
                phrase,
                prose,
                f"<p>{phrase}</p>",
                f"<p>{phrase} {prose}</p>",
                f"<p>{phrase}</p>{links_html}",
            ],
        )
        if style == "tags" and role in ("sidebar", "comments"):
            variants.append(
                f'<article><div class="content"><p>{prose}</p></div></article>'
                * rng.randint(1, 4)
            )
        inner_html, (tags, class_names) = rng.choice(variants), BOILERPLATE_ROLES[role]
        if style == "tags" and tags:
            return f"<{tags.split()[0]}>{inner_html}</{tags.split()[0]}>"
        tag = rng.choice(["div", "div", "section"])
        class_name = "" if style == "bare" else rng.choice(class_names.split())
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _main(self, max_words: int | None) -> str:
        text = self._text(max_words)
        if self._chance.random() < 0.03:
            text = self._chance.choice(_BOILERPLATE_PHRASES["footer"])
        self._lines.append(text)
        return escape(text)

    def _other(self, max_words: int | None) -> str:
        """Return boilerplate text, prefixed with a dash so it isn't mistaken for an identical article line."""
        return escape(f"-{self._text(max_words)}")

    def _text(self, max_words: int | None) -> str:
        passage = self._chance.choice(self._passages)
        return (
            " ".join(
                passage.split(maxsplit=max_words)[: self._chance.randint(1, max_words)]
            )
            if max_words
            else passage
        )
