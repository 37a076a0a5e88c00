"""Build training pages for the block labeller without manual annotation.

Pages that mark their article with semantic tags are labelled from their markup. Synthetic pages are
generated by placing sampled text in random layouts, often without semantic tags or class names, so
that the labeller also learns from a block's structure and context.
"""

import html
import random
from collections.abc import Sequence
from typing import NamedTuple

from evenkeel.llm.html_blocks import Block, leaf_blocks


class Region(NamedTuple):
    """A page region with its semantic tag (if any), common class names and typical phrases."""

    tag: str
    names: str
    phrases: str = ""


MENU = Region(
    "nav", "breadcrumb breadcrumbs menu nav navbar navigation pagination", "Home|Next"
)
HEADER = Region(
    "header", "banner brand header logo masthead site-header top-bar", "Sign in"
)
FOOTER = Region(
    "footer", "bottom contentinfo copyright footer legal", "© All rights reserved"
)
SIDEBAR = Region(
    "aside",
    "complementary popular recommended related side sidebar widget",
    "Related|Most read",
)
NOTICE = Region(
    "dialog",
    "alert consent cookie cookies gdpr modal notice popup",
    "We use cookies|Accept",
)
ADVERT = Region(
    "", "ad ads advert advertisement promo sponsor sponsored", "Advertisement|Sponsored"
)
FORM = Region(
    "form", "login newsletter search signup subscribe", "Subscribe|Your email"
)
COMMENTS = Region(
    "", "comment comments discussion replies responses", "Comments|Leave a reply"
)
SHARING = Region("", "share sharing social tags", "Share this|Tags")
BOILERPLATE = (MENU, HEADER, FOOTER, SIDEBAR, NOTICE, ADVERT, FORM, COMMENTS, SHARING)

_ARTICLE_NAMES = (
    "article article-body content entry-content main post story text".split()
)
_WRAPPER_NAMES = "col container inner layout page row wrapper".split()
_MAIN_TAGS = frozenset({"article", "main"})
_BOILERPLATE_HINTS = frozenset(
    hint
    for region in BOILERPLATE
    for hint in (region.tag, *(f".{name}" for name in region.names.split()))
)
# A private-use character prefixed to generated article blocks to identify them after parsing.
_LABEL_MARKER = chr(0xE000)


class LabelledPage(NamedTuple):
    blocks: list[Block]
    is_main: list[bool]


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label a page from its tags and class names, or return ``None`` if no article is found."""

    def is_main_content(block: Block) -> bool:
        hints = block.path & _BOILERPLATE_HINTS
        is_headline = block.tag == "h1" and hints <= {"header", ".header"}
        return bool(block.path & _MAIN_TAGS) and (is_headline or not hints)

    labels = list(map(is_main_content, blocks))
    return LabelledPage(blocks, labels) if any(labels) else None


def generate_page(words: Sequence[str], draw: random.Random) -> LabelledPage:
    """Generate a labelled page with a random layout and text spans sampled from ``words``."""
    blocks = leaf_blocks(_PageGenerator(words, draw).page())
    unmarked_blocks = [
        block._replace(text=block.text.replace(_LABEL_MARKER, "")) for block in blocks
    ]
    return LabelledPage(
        unmarked_blocks, [block.text.startswith(_LABEL_MARKER) for block in blocks]
    )


class _PageGenerator:
    def __init__(self, words: Sequence[str], draw: random.Random) -> None:
        self._words, self._draw = words, draw
        self._has_tags, self._has_names = self._chance(0.6), self._chance(0.7)
        self._paragraph = draw.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        self._clutter = draw.choices([1, 0.4, 0], [14, 4, 2])[0]

    def page(self) -> str:
        content = self._some(SIDEBAR, MENU, ADVERT, share=0.2) + self._article()
        content += self._some(SHARING, COMMENTS, SIDEBAR, ADVERT, FORM)
        body = self._some(NOTICE, HEADER, MENU, ADVERT, share=0.6) + self._wrapped(
            content, "main"
        )
        body += self._some(SIDEBAR, FORM, NOTICE, share=0.2) + self._some(
            FOOTER, share=0.8
        )
        # Some sites wrap the whole page in a form or an element with a boilerplate-like class or id.
        misleading_wrapper = self._draw.choice(
            ["<form>", '<div class="has-sidebar">', '<div id="no-ads">']
        )
        return (
            misleading_wrapper + body
            if self._chance(0.1)
            else self._wrapped(body, "div")
        )

    def _article(self) -> str:
        title = f"<h1>{self._main_text(2, 12)}</h1>" * self._chance(0.85)
        parts = [
            (
                f"<header>{title}</header>"
                if self._has_tags and self._chance(0.2)
                else title
            )
        ]
        # Without a tag or class hint, inline boilerplate is indistinguishable from article text.
        inline_regions = (ADVERT, SHARING, SIDEBAR, FORM, NOTICE)
        inline_regions = [
            region
            for region in inline_regions
            if self._has_names or self._has_tags and region.tag
        ]
        for _ in range(self._draw.randint(1, self._draw.choice((3, 8, 20)))):
            heading = "<h{0}>{1}</h{0}>".format(
                self._draw.randint(2, 4), self._main_text(1, 6)
            )
            parts += [heading * self._chance(0.2), self._passage()]
            parts.append(self._some(*inline_regions, share=0.02))
        if self._chance(0.3):
            parts[1:] = [self._element("section", _ARTICLE_NAMES, "".join(parts[1:]))]
        if self._has_names:
            parts.append(self._some(SHARING, FOOTER, COMMENTS, share=0.15))
        if self._chance(0.05 if self._clutter else 0.6):
            return "".join(parts)
        tag = self._draw.choice(("article", "article", "main"))
        return self._element(tag, _ARTICLE_NAMES, "".join(parts))

    def _passage(self) -> str:
        kind = self._draw.choices(["p", "list", "table", "other"], [20, 4, 1, 2])[0]
        if kind == "p":
            return self._paragraph.format(
                self._main_text(1, self._draw.choice((12, 60, 120)))
            )
        if kind == "list":
            max_words = self._draw.choice((2, 20))
            items = (
                f"<li>{self._main_text(1, max_words)}</li>" for _ in self._several(2, 5)
            )
            return "<{0}>{1}</{0}>".format(
                self._draw.choice(("ul", "ol")), "".join(items)
            )
        if kind == "table":
            rows = (
                f"<tr><th>{self._main_text(1, 3)}<td>{self._main_text(1, 8)}"
                for _ in "12"
            )
            return f"<table>{''.join(rows)}</table>"
        tag = self._draw.choice(("blockquote", "pre", "figcaption", "dd"))
        return f"<{tag}>{self._main_text(1, 40)}</{tag}>"

    def _main_text(self, min_words: int, max_words: int) -> str:
        inline_tag = self._draw.choice(("a", "b", "code", "em", "i", "span", "strong"))
        text = _LABEL_MARKER + self._text(min_words, max_words)
        if self._chance(0.25):
            return f"{text} <{inline_tag}>{self._text(1, 4)}</{inline_tag}> {self._text(1, max_words)}"
        return (
            f"<{inline_tag}>{text}</{inline_tag}>"
            if inline_tag != "a" and self._chance(0.1)
            else text
        )

    def _some(self, *regions: Region, share: float = 0.45) -> str:
        sampled_regions = [
            region for region in regions if self._chance(share * self._clutter)
        ]
        if self._chance(0.3):
            self._draw.shuffle(sampled_regions)
        return "".join(map(self._boilerplate, sampled_regions))

    def _boilerplate(self, region: Region) -> str:
        phrase = self._draw.choice(
            [*region.phrases.split("|"), self._text(1, 4), self._text(1, 4)]
        )
        tag = self._draw.choice(
            ("h1", "div") if region is HEADER else ("h2", "h3", "h4", "div")
        )
        title = f"<{tag}>{phrase}</{tag}>" * self._chance(
            0.8 if region is COMMENTS else 0.5
        )
        line_template = self._draw.choice(
            ("{}", "<p>{}</p>", "<div><span>{}</span></div>")
        )
        lines = "".join(
            line_template.format(self._text(3, 30)) for _ in self._several(1, 2)
        )
        if region is COMMENTS:
            content = self._comments()
        elif region is FORM:
            content = f"{lines}<label>{self._text(1, 3)}</label><input>"
        elif region in (MENU, SHARING):
            content = self._links()
        else:
            content = self._draw.choice(
                (lines, lines + self._links(), self._links() + lines)
            )
        return self._element(
            region.tag or "section", region.names.split(), title + content
        )

    def _comments(self) -> str:
        tag = self._draw.choice(("article", "div", "li"))
        author_template = self._draw.choice(
            ("<div><a>{}</a></div>", "<b>{}</b>", "<p>{} says:</p>")
        )
        comments = (
            (
                f"{author_template.format(self._text(1, 2))}<p>{self._text(3, 70)}</p>"
                if not self._has_names or self._chance(0.6)
                else f"<p>{self._text(3, 70)}</p>"
            )
            for _ in self._several(1, 6)
        )
        thread = "".join(
            self._element(tag, ["comment", "item"], comment) for comment in comments
        )
        return self._element("ol", ["list"], thread) if tag == "li" else thread

    def _links(self) -> str:
        max_words = self._draw.choice((2, 2, 10))
        links = [f"<a>{self._text(1, max_words)}</a>" for _ in self._several(1, 8)]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _wrapped(self, content: str, tag: str) -> str:
        return (
            self._element(tag, _WRAPPER_NAMES, content)
            if self._chance(0.4)
            else content
        )

    def _element(self, tag: str, class_names: Sequence[str], content: str) -> str:
        tag = (
            tag if self._has_tags and (tag != "section" or self._chance(0.4)) else "div"
        )
        has_class = self._has_names and (tag in ("div", "section") or self._chance(0.5))
        return f'<{tag} class="{self._draw.choice(class_names) * has_class}">{content}</{tag}>'

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._draw.randrange(len(self._words))
        span = self._words[start : start + self._draw.randint(min_words, max_words)]
        return html.escape(" ".join(span).replace(_LABEL_MARKER, ""))

    def _several(self, min_count: int, max_count: int) -> range:
        return range(self._draw.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
