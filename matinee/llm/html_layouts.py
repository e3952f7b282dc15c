"""Generate synthetic labelled pages by placing crawled prose in random layouts.

The article text is known, so no manual labelling is needed. The surrounding boilerplate is built
from the same prose. Like real sites, layouts mark their sections by tag, by class or not at all.
"""

from collections.abc import Sequence
from html import escape
from random import Random

# Page section -> (semantic tag, common class names, typical phrases).
PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar top-nav breadcrumbs pagination", ()),
    "header": ("header", "header site-header masthead topbar", ("Log in", "Sign up")),
    "footer": (
        "footer",
        "footer site-footer colophon legal",
        ("© All rights reserved.", "Privacy"),
    ),
    "sidebar": (
        "aside",
        "sidebar widget related-posts right-rail",
        ("Related", "Read more"),
    ),
    "notice": (
        "dialog",
        "cookie-banner notice consent modal",
        ("We use cookies.", "Privacy"),
    ),
    "advert": (
        "aside",
        "ad advert ad-slot sponsored promo",
        ("Advertisement", "Sponsored:"),
    ),
    "form": (
        "form",
        "newsletter search-box signup",
        ("Subscribe to our newsletter", "Sign in"),
    ),
    "sharing": ("aside", "share social-links post-tags", ("Share",)),
    "comment": (
        "",
        "comments comment-list discussion responses",
        ("Comments", "Leave a reply"),
    ),
    "article": ("article", "post entry-content story article-body content", ()),
    "frame": ("main", "main page-content wrapper with-sidebar", ()),
}
_GENERIC_CLASSES = ("box", "row", "col", "c1", "block", "inner")


def generate_page(paragraphs: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML of a page built from `paragraphs`, and its expected main text."""
    generator = _LayoutGenerator(paragraphs, Random(seed))
    return generator.page(), "\n\n".join(generator.article_blocks)


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._prose, self._random = paragraphs, rng
        self._naming = rng.choices(("tags", "classes", "none"), (5, 4, 2))[0]
        self.article_blocks: list[str] = []

    def page(self) -> str:
        top = self._some("notice", "header", "menu", "advert")
        main = self._some("menu", "sidebar", share=0.2) + self._article()
        main += self._some("sharing", "comment", "sidebar", "advert", share=0.4)
        if self._chance(0.6):
            main = self._part("frame", main)
        bottom = self._some("sidebar", "form", "notice", share=0.3) + self._some(
            "footer", share=0.9
        )
        if self._chance(0.12):
            cells = f"<tr><td>{top}<tr><td>{self._links(2)}<td>{main}"
            return f"<table>{cells}<tr><td>{self._furniture('footer')}</table>{bottom}"
        return f"<html><body>{top}{main}{bottom}</body></html>"

    def _chance(self, share: float) -> bool:
        return self._random.random() < share

    def _times(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._prose).split()
        return " ".join(words[: self._random.randint((max_words + 3) // 4, max_words)])

    def _part(self, section: str, inner_html: str, must_name: bool = False) -> str:
        tag, classes, _ = PAGE_SECTIONS[section]
        if self._naming == "tags" and tag and self._chance(0.8):
            return f"<{tag}>{inner_html}</{tag}>"
        is_named = must_name or self._naming != "none" and self._chance(0.9)
        name = self._random.choice(classes.split() if is_named else _GENERIC_CLASSES)
        wrapper = self._random.choice(("div", "div", "section"))
        return f'<{wrapper} {self._random.choice(("class", "id"))}="{name}">{inner_html}</{wrapper}>'

    def _some(
        self, *sections: str, share: float = 0.65, must_name: bool = False
    ) -> str:
        selected = [section for section in sections if self._chance(share)]
        return "".join(
            self._part(section, self._furniture(section), must_name)
            for section in selected
        )

    def _furniture(self, section: str) -> str:
        """Generate the inner HTML of a boilerplate section."""
        phrases, fragments = PAGE_SECTIONS[section][2], []
        if phrases and self._chance(0.6):
            tag = self._random.choice(
                ("h2", "h3") if section == "comment" else ("p", "div", "h3")
            )
            fragments.append(f"<{tag}>{self._random.choice(phrases)}</{tag}>")
        if section == "header":
            tag = self._random.choice(("h1", "div"))
            fragments.append(f'<{tag}><a href="/">{escape(self._words(3))}</a></{tag}>')
        if (
            section in ("menu", "sharing")
            or section in ("sidebar", "footer")
            and self._chance(0.6)
        ):
            fragments.append(self._links(8 if section == "sidebar" else 2))
        if section == "comment":
            fragments.extend(self._comment() for _ in self._times(4))
        elif section not in ("menu", "sharing"):
            text = escape(self._words(self._random.choice((12, 30, 60))))
            if phrases and self._chance(0.4):
                text = f"{self._random.choice(phrases)} {text}"
            fragments.append(f"<p>{text}</p>" if self._chance(0.6) else text)
        return "".join(fragments)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{escape(self._words(max_words))}</a>' for _ in self._times(6)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _comment(self) -> str:
        tag = "article" if self._naming == "tags" and self._chance(0.3) else "div"
        author = escape(self._words(2)) + self._random.choice(("", " says:", " wrote:"))
        return f"<{tag}><b>{author}</b><p>{escape(self._words(60))}</p></{tag}>"

    def _article(self) -> str:
        title = self._kept("h1", 12) if self._chance(0.9) else ""
        if self._naming == "tags" and self._chance(0.3):
            title = f"<header>{title}</header>"
        paragraph_tag = "div" if self._chance(0.1) else "p"
        body = "".join(
            self._passage(paragraph_tag)
            for _ in self._times(self._random.choice((2, 12)))
        )
        if self._chance(0.3):
            body = f"<div>{body}</div>"
        footer = self._some("sharing", "footer", "comment", share=0.12, must_name=True)
        if self._chance(0.1):
            return title.replace("header>", "div>") + self._part(
                "article", body + footer
            )
        if self._chance(0.1):
            return title.replace("header>", "div>") + body + footer
        return self._part("article", title + body + footer)

    def _passage(self, paragraph_tag: str) -> str:
        match self._random.randrange(20):
            case 0 | 1:
                return self._kept(
                    self._random.choice(("h2", "h3", "h4")), 8
                ) + self._kept("p", 90)
            case 2:
                tag = self._random.choice(("ul", "ol"))
                return f"<{tag}>{''.join(self._kept('li', 14) for _ in self._times(4))}</{tag}>"
            case 3:
                inner_html = self._kept(self._random.choice(("p", "span")), 50)
                return f"<blockquote>{inner_html}</blockquote>"
            case 4:
                rows = (
                    self._kept(cell, 4) + self._kept(cell, 4) for cell in ("th", "td")
                )
                return f"<table><tr>{'<tr>'.join(rows)}</table>"
            case 5:
                caption = self._kept("figcaption", 12)
                return f"<figure><img>{caption}</figure>{self._kept('pre', 20)}"
            case 6:
                return f"<section>{self._kept('h2', 8)}{self._kept('p', 90)}</section>"
            case 7 | 8:
                section = self._random.choice(
                    ("advert", "sidebar", "form", "notice", "menu")
                )
                boilerplate = self._some(section, share=1, must_name=True)
                return (
                    self._kept(paragraph_tag, 90)
                    + boilerplate
                    + self._kept(paragraph_tag, 90)
                )
            case 9:
                return f"{self._kept(paragraph_tag, 90)}<div hidden>{escape(self._words(30))}</div>"
        return self._kept(paragraph_tag, self._random.choice((4, 40, 400)))

    def _kept(self, tag: str, max_words: int) -> str:
        """Generate a main-content block and record its text in `article_blocks`."""
        text = self._words(max_words)
        if self._chance(0.04):
            phrase = self._random.choice(
                PAGE_SECTIONS["footer"][2] + PAGE_SECTIONS["sidebar"][2]
            )
            text = " ".join(self._random.sample([text, phrase], 2))
        self.article_blocks.append(text)
        first, space, rest = escape(text).partition(" ")
        if self._chance(0.2):
            first = f'<a href="/">{first}</a>'
        return f"<{tag}>{first}{space}{rest}</{tag}>"
