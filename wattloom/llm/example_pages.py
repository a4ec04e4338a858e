"""Generate synthetic labelled pages in common web layouts, for training when no labelled data is available.

The text is random. Each section is labelled by the type it was generated as, while its markup hints may be
informative, meaningless, misleading or absent, so that the model learns how reliable those hints are.
"""

from collections.abc import Iterator
from random import Random

from wattloom.llm.dom import ARTICLE, COMMENTS, SECTION_KEYWORDS, TOPIC_WORDS

# Tag used for each section on pages with semantic markup.
_SEMANTIC_TAGS = {
    ARTICLE: "article",
    "footer": "footer",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}

_GENERIC_WRAPPERS = (
    "<div>{}</div>",
    '<div class="x9k2">{}</div>',
    "<section>{}</section>",
)
_CODE_WRAPPERS = (
    "<pre>{}</pre>",
    "<pre><code>{}</code></pre>",
    "<p><code>{}</code></p>",
)

_TOPICS = sorted(TOPIC_WORDS)
_ALL_PART_WORDS = " ".join(SECTION_KEYWORDS.values()).split()
_COMMENT_CAPTIONS = sorted(set(SECTION_KEYWORDS[COMMENTS].split()) - TOPIC_WORDS)


def generate_example_pages(num_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``num_pages`` synthetic ``(html, main_text)`` pairs."""
    rng = Random(seed)
    for _ in range(num_pages):
        page = _Layout(rng)
        yield page.html(), "\n".join(page.main_lines)


class _Layout:
    """Builder for one random page. Sections are marked by semantic tags or class names; some or all may be unmarked."""

    def __init__(self, rng: Random):
        self._random = rng
        self._markup = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self._unnamed = 1 if self._markup == "bare" else rng.choice([0, 0, 0.4])
        self._box = rng.choice(
            ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</table>"]
        )
        self._headline = self._words(2, 10)
        self.main_lines: list[str] = []

    def html(self) -> str:
        """Generate the page's HTML and record its main text in ``main_lines``."""
        main_column = self._article() if self._chance(0.95) else ""
        main_column += self._some(0.35, "comments", "sidebar", "form")
        if self._chance(0.4):
            main_column = self._some(0.3, "menu") + main_column
            main_column = (
                f"<main>{main_column}</main>"
                if self._markup == "semantic"
                else self._part(ARTICLE, main_column)
            )
        body = (
            self._some(0.3, "sidebar", "advert")
            + main_column
            + self._some(0.4, "comments", "sidebar", "advert")
        )
        if self._chance(0.4):
            body = f'<div class="{self._random.choice(["wrap", "page", "has-sidebar", "content"])}">{body}</div>'
        body = (
            self._some(0.6, "notice", "header", "menu")
            + body
            + self._some(0.5, "form", "footer", "notice")
        )
        if self._chance(0.08):
            body = f"<form>{body}</form>"
        title = self._headline if self._chance(0.8) else self._words(2, 4)
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self) -> str:
        heading = (
            self._main("h1" if self._chance(0.75) else "h2", self._headline)
            if self._chance(0.85)
            else ""
        )
        if heading and self._chance(0.25):
            heading = self._part("header", heading)
        style = self._random.choice(["p", "p", "p", "div", "br", "wrapped"])
        text = self._section(style)
        wrapper = self._random.choice(["section", "div"])
        if self._chance(0.4):
            text = f"<{wrapper}>{text}</{wrapper}>" if self._chance(0.4) else text
            text += "".join(
                self._subsection(wrapper, style)
                for _ in range(self._random.randint(1, 2))
            )
        if self._chance(0.25):
            text += self._comments(is_named=self._unnamed == 0 and self._chance(0.4))
        if self._unnamed == 0 and self._chance(0.12):
            return heading + text
        if self._chance(0.15):
            return heading + self._part(ARTICLE, text)
        return self._part(
            ARTICLE, heading + (f"<div>{text}</div>" if self._chance(0.3) else text)
        )

    def _subsection(self, tag: str, style: str) -> str:
        """Generate a subsection whose anchor id may match its heading."""
        if self._chance(0.25):
            return f"<{tag}>{self._section(style)}</{tag}>"
        title = self._title(_TOPICS)
        anchor = (title if self._chance(0.8) else self._title(_TOPICS)).replace(
            " ", "-"
        )
        heading = self._main(self._random.choice(["h2", "h3"]), title)
        return f'<{tag} id="{anchor if self._chance(0.8) else ""}">{heading}{self._section(style)}</{tag}>'

    def _title(self, names: list[str]) -> str:
        return (
            f"{self._random.choice(names)} {self._words(0, 2)}".strip()
            if self._chance(0.7)
            else self._words(1, 4)
        )

    def _comments(self, is_named: bool) -> str:
        """Generate a comment thread identifiable by its class or id, its heading or its repeated bylines."""
        has_caption = self._chance(0.5)
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._markup == "semantic" else "div"]
        )
        byline_templates = [
            "<b>{0}</b><p>{1}</p>",
            "<p>{0}</p><p>{1}</p>",
            "<h4>{0}</h4>{1}",
            "<p>{1}</p><div>{0}</div>",
        ]
        has_hint = is_named or has_caption
        template = self._random.choice(
            [*byline_templates, "<p>{1}</p>", "{1}"] if has_hint else byline_templates
        )
        tag = "p" if template == "{1}" and self._chance(0.6) else tag
        count = self._random.randint(1 if has_hint else 2, 4)
        max_words = self._random.choice([10, 30, 100])
        comments = (
            template.format(self._words(1, 4), self._words(3, max_words))
            for _ in range(count)
        )
        thread = "".join(f"<{tag}>{comment}</{tag}>" for comment in comments)
        thread = (
            f"<ol>{thread}</ol>"
            if tag == "li"
            else f"<div>{thread}</div>" if self._chance(0.2) else thread
        )
        if has_caption or self._chance(0.5):
            caption = (
                self._random.choice(_COMMENT_CAPTIONS)
                if has_caption
                else self._title(_TOPICS)
            )
            thread = "<{0}>{1} {2}</{0}>{3}".format(
                self._random.choice(["h2", "h3", "h4"]), count, caption, thread
            )
        if (
            has_caption
            and template in byline_templates
            and count > 1
            and self._chance(0.4)
        ):
            return thread
        return (
            self._named(COMMENTS, thread)
            if is_named
            else self._random.choice(_GENERIC_WRAPPERS).format(thread)
        )

    def _section(self, style: str) -> str:
        blocks = []
        for _ in range(self._random.choice([1, 1, 2, 4, 8])):
            blocks.append(
                self._main(style, self._words(1, self._random.choice([4, 30, 90, 90])))
            )
            if self._chance(0.3):
                blocks.append(self._insert())
            if self._unnamed == 0:
                blocks.append(
                    self._some(
                        0.1,
                        *(
                            section
                            for section in SECTION_KEYWORDS
                            if section != ARTICLE
                        ),
                    )
                )
            if self._chance(0.03):
                blocks.append(self._links())
        return "".join(blocks)

    def _insert(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        tag = self._random.choice(
            ["h2", "h3", "pre", "blockquote", "figure", "ul", "ol", "dl", "table"]
        )
        child_tag = {
            "blockquote": "p",
            "figure": "figcaption",
            "ul": "li",
            "ol": "li",
            "dl": "dd",
            "table": "td",
        }.get(tag)
        if tag in ("h2", "h3") and self._chance(0.7):
            title = self._title(
                self._random.choice([_TOPICS, _ALL_PART_WORDS, _COMMENT_CAPTIONS])
            )
            self.main_lines.append(title)
            return f'<{tag} id="{title.replace(" ", "-") if self._chance(0.7) else ""}">{title}</{tag}>'
        if tag == "pre":
            return self._code()
        if child_tag is None:
            return self._main(tag, self._words(1, 8))
        items = "".join(
            self._main(child_tag, self._words(1, 15))
            for _ in range(self._random.randint(1, 3))
        )
        return (
            f"<table><tr>{items}</tr></table>"
            if tag == "table"
            else f"<{tag}>{items}</{tag}>"
        )

    def _code(self) -> str:
        """Generate a line of code with a syntax-highlighting span whose class contains a section keyword."""
        plain = self._words(0, 5)
        highlighted = self._words(1, 6)
        self.main_lines.append(f"{plain} {highlighted}".strip())
        line = f'{plain} <span class="token-{self._random.choice(_ALL_PART_WORDS)}">{highlighted}</span>'
        return self._random.choice(_CODE_WRAPPERS).format(line)

    def _main(self, tag: str, line: str) -> str:
        self.main_lines.append(line)
        if self._chance(0.2):
            first, space, rest = line.partition(" ")
            line = f'<a href="/">{first}</a>{space}{rest}'
        return {"br": f"{line}<br><br>", "wrapped": f"<div><p>{line}</p></div>"}.get(
            tag, f"<{tag}>{line}</{tag}>"
        )

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._other(section) for section in sections if self._chance(probability)
        )

    def _other(self, section: str) -> str:
        if section == COMMENTS:
            return self._comments(is_named=not self._chance(self._unnamed))
        return self._part(section, self._clutter(section))

    def _clutter(self, section: str) -> str:
        max_words = self._random.choice([10, 30] if self._unnamed else [10, 30, 100])
        if section == "menu" or self._chance(0.15):
            return self._links()
        if section == "header":
            return (
                self._random.choice(["<h1>{}</h1>", "<p>{}</p>"]).format(
                    self._words(1, 2)
                )
                + self._links()
            )
        text = self._random.choice(["{}", "<p>{}</p>"]).format(
            self._words(2, max_words)
        )
        if section == "sidebar" and self._chance(0.4):
            return f"<h3>{self._title(_TOPICS)} {self._words(1, 1)}</h3>{self._links()}"
        caption = (
            f"<h3>{self._words(1, 3)}</h3>"
            if self._unnamed == 0 and self._chance(0.2)
            else ""
        )
        return caption + text + (self._links() if self._chance(0.4) else "")

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(1, 4)}</a>'
            for _ in range(self._random.randint(2, 4))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.5)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _part(self, section: str, inner_html: str) -> str:
        if self._markup == "bare" or (
            section != ARTICLE and self._chance(self._unnamed)
        ):
            return self._box.format(inner_html)
        tag = (
            "form"
            if section == "form"
            else _SEMANTIC_TAGS.get(section) if self._markup == "semantic" else None
        )
        return (
            f"<{tag}>{inner_html}</{tag}>" if tag else self._named(section, inner_html)
        )

    def _named(self, section: str, inner_html: str) -> str:
        keyword = self._random.choice(SECTION_KEYWORDS[section].split())
        attribute = self._random.choice(["class", "class", "id"])
        tag = self._random.choice(
            ["div", "div", "section"] if "<" in inner_html else ["div", "p", "span"]
        )
        element = f'<{tag} {attribute}="{keyword}">{inner_html}</{tag}>'
        return element + "<br>" if tag == "span" else element

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
