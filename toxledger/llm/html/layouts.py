"""Synthetic HTML pages with ground-truth main text, for training when no labels are available.

The features never read the text itself, so it is placeholder text. Only the properties they use
vary: tags, attribute tokens, nesting, links and text lengths.
"""

import itertools
import random
from collections.abc import Callable, Iterator

# Common class and id tokens for each kind of page element.
CONTENT_WORDS = "article body content entry main post prose story text"
COMMENT_WORDS = (
    "comment comments discussion feedback replies reply respond responses thread"
)
ADVERT_WORDS = "ad ads advert adverts advertisement advertising promo sponsor sponsored"
BOILERPLATE_WORDS = f"""{ADVERT_WORDS}
    alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog disclaimer foot footer gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popular popup rail recommended related search
    share sharing side sidebar signup social subscribe tags teaser toolbar topbar trending widget
"""

# Class prefixes that indicate a state or topic rather than a role, as in "has-comments".
MODIFIER_WORDS = "category has no tag with without"

# Words used in section titles, and therefore in their ids. Many are also boilerplate tokens.
TOPIC_WORDS = """
    advertising background conclusion discussion feedback history introduction legal methods notes
    overview popular recommended references related responses results search share side social
"""


def generate_example_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield the HTML and main text of ``count`` pages, deterministically for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        page = _SyntheticPage(rng)
        yield page.html(), "\n".join(page.lines)


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 0.6), (0.6, 1), (0, 1), (0, 0)]
        )
        self._longest = (
            rng.choice([4, 15, 60, 150]) if self._semantic or self._named else 120
        )
        self._paragraph_tag = rng.choices(["p", "div", "br"], [8, 1, 1])[0]
        self._anonymous = self._tabular = False
        self._serial_numbers = itertools.count()
        self.lines: list[str] = []

    def html(self) -> str:
        if self._odds(0.06):
            return self._only_article()
        article = self._article()
        # Some sites mark up the article but use site-specific names for everything else.
        self._anonymous = self._odds(0.15)
        middle = [article + self._some(self._comments, self._link_box, odds=0.3)]
        middle.insert(
            self._chance.randrange(2), self._some(self._sidebar, self._notice, odds=0.3)
        )
        self._tabular = not self._semantic and self._odds(0.3)
        top = self._some(self._masthead, self._menu, self._notice, self._notice)
        bottom = self._some(
            self._teasers, self._comments, self._form, self._notice, odds=0.2
        )
        bottom += self._some(self._footer, odds=0.85)
        body = "".join(middle)
        for _ in range(self._chance.randrange(3)):
            body = self._wrapper(body)
        page = top + body + bottom
        if self._tabular:
            rows = (
                "<tr><td>" + "<td>".join(cells) for cells in ([top], middle, [bottom])
            )
            page = self._tag("table", "".join(rows))
        return f"<html><body>{self._wrapper(page) if self._odds(0.3) else page}</body></html>"

    def _only_article(self) -> str:
        text = (
            self._line(self._longest)
            if self._odds(0.3)
            else self._repeat(self._passage, 1, 5)
        )
        return f"<html><body>{text}</body></html>" if self._odds(0.5) else text

    def _article(self) -> str:
        level = self._chance.choice("1111112 ")
        title = f"<h{level}>{self._line(12)}</h{level}>" if level != " " else ""
        if level == "1" and self._odds(0.35):
            title = self._box("header", "header", title)
        build_first = self._paragraph
        build_next = self._passage
        if self._odds(0.25):
            build_first = build_next = self._chance.choice(
                [self._section, self._titled_section]
            )
        body = build_first() + self._repeat(
            build_next, 0, self._chance.choice([1, 6, 20])
        )
        if self._semantic or self._named:
            body += self._some(self._sources, odds=0.12)
        hinted = True
        if self._odds(0.35):
            body = self._box("div", CONTENT_WORDS, body)
            hinted = self._odds(0.6)
        if self._named and self._odds(0.2):
            body = self._tag("div", self._tag("div", body) + self._sidebar())
        trailer = self._some(self._link_box, odds=0.2)
        if self._semantic or self._named:
            trailer += self._some(self._comments, self._footer, self._form, odds=0.15)
        if self._semantic and self._odds(0.12):
            return self._tag("article", title + body + trailer + self._replies())
        return self._box(
            "article article main", CONTENT_WORDS, title + body + trailer, hinted
        )

    def _passage(self) -> str:
        kind = self._chance.randrange(30)
        if kind < 2:
            return self._anchored("h2 h3", self._line(8)) + self._paragraph()
        if kind == 2:
            return self._tag(
                "ul ol", self._repeat(lambda: self._tag("li", self._line(20)), 2, 5)
            )
        if kind == 3:
            quoted = self._paragraph() if self._odds(0.5) else self._line(40)
            return self._tag("blockquote pre", quoted)
        if kind == 4:
            return self._tag("table", self._repeat(self._table_row, 1, 3))
        if kind == 5:
            return self._section()
        if kind == 6:
            return self._paragraph() + self._line(self._longest) + self._paragraph()
        if kind < 9 and (self._semantic or self._named):
            return self._notice()
        if kind == 9:
            return self._titled_section()
        if kind == 10 and (self._semantic or self._named):
            return self._tag("p", self._tag("a", self._line(12)))
        if kind == 11:
            return self._interrupted_paragraph()
        return self._paragraph()

    def _titled_section(self) -> str:
        heading = self._some(lambda: self._tag("h2 h3", self._line(4)), odds=0.8)
        return self._anchored("section", heading + self._repeat(self._paragraph, 1, 3))

    def _sources(self) -> str:
        heading = self._some(lambda: self._anchored("h2 h3", self._line(2)), odds=0.7)
        items = self._repeat(
            lambda: self._tag("li", self._tag("a", self._line(10))), 1, 5
        )
        sources = heading + self._tag("ul ol", items)
        return self._anchored("section", sources) if self._odds(0.25) else sources

    def _interrupted_paragraph(self) -> str:
        """Build a paragraph with an inline advert, or a main-text word with a misleading class."""
        words = self._line(self._longest).split()
        index = self._chance.randrange(len(words))
        if self._odds(0.7):
            advert = self._link(8) if self._odds(0.3) else self._words(12)
            words.insert(
                index + 1, f'<span class="{self._pick(ADVERT_WORDS)}">{advert}</span>'
            )
        else:
            words[index] = (
                f'<span class="{self._pick(COMMENT_WORDS)}">{words[index]}</span>'
            )
        return self._tag("p", " ".join(words))

    def _anchored(self, tags: str, inner_html: str) -> str:
        words = [self._pick(TOPIC_WORDS), self._pick("effects impact issues work")]
        tag = self._pick(tags)
        slug = "-".join(words[: self._chance.randrange(3)])
        return (
            f'<{tag} id="{slug}">{inner_html}</{tag}>'
            if slug
            else self._tag(tag, inner_html)
        )

    def _replies(self) -> str:
        """Build comments identifiable only as ``<article>`` elements nested in the main article."""

        def build_reply() -> str:
            author = self._some(lambda: self._tag("footer header h4 b", self._words(2)))
            return self._tag("article", author + self._remark(100))

        replies = self._repeat(build_reply, 1, 5)
        heading = self._some(lambda: self._tag("h2 h3", self._words(2)))
        return (
            self._tag("section div", heading + replies) if self._odds(0.6) else replies
        )

    def _section(self) -> str:
        body = self._repeat(self._paragraph, 1, 3)
        return self._tag(
            "section div", self._tag("div", body) if self._odds(0.4) else body
        )

    def _table_row(self) -> str:
        return self._tag(
            "tr", self._repeat(lambda: self._tag("td", self._line(4)), 2, 3)
        )

    def _paragraph(self) -> str:
        words = self._line(self._longest).split()
        if len(words) > 4 and self._odds(0.3):
            link_length = self._chance.randint(1, min(8, len(words) // 2))
            words[-link_length:] = [self._tag("a", " ".join(words[-link_length:]))]
        if self._paragraph_tag == "br":
            return " ".join(words) + "<br>"
        if self._odds(0.05):
            words.append(f"<br>{self._line(self._longest)}")
        return self._tag(self._paragraph_tag, " ".join(words))

    def _masthead(self) -> str:
        site_name = self._link(3) if self._odds(0.5) else self._words(3)
        extras = self._some(lambda: self._tag("p div", self._words(10)), self._menu)
        return self._box(
            "header", BOILERPLATE_WORDS, self._tag("div div h1 h2", site_name) + extras
        )

    def _menu(self) -> str:
        return self._box(
            "nav", BOILERPLATE_WORDS, self._links(2), hinted=self._odds(0.8)
        )

    def _link_box(self) -> str:
        heading = self._some(lambda: self._tag("h2 h3 h4", self._words(3)))
        return self._box(
            "aside",
            BOILERPLATE_WORDS,
            heading + self._links(10),
            hinted=self._odds(0.7),
        )

    def _notice(self) -> str:
        return self._box(
            "div div aside",
            BOILERPLATE_WORDS,
            self._remark(40) + self._some(self._link),
        )

    def _sidebar(self) -> str:
        teasers = self._repeat(
            lambda: self._tag("div p section article", self._remark(50)), 1, 3
        )
        heading = self._some(lambda: self._tag("h2 h3", self._words(3)))
        return self._box(
            "aside", BOILERPLATE_WORDS, heading + teasers + self._some(self._link_box)
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._tag(
                "div li article", self._tag("h3", self._link(9)) + self._remark(30)
            )

        teasers = self._tag("h2", self._words(3)) + self._repeat(build_teaser, 2, 4)
        return self._box(
            "section aside", BOILERPLATE_WORDS, teasers, hinted=self._odds(0.5)
        )

    def _footer(self) -> str:
        return self._box(
            "footer", BOILERPLATE_WORDS, self._remark(40) + self._some(self._menu)
        )

    def _form(self) -> str:
        label = self._tag("label", self._words(4))
        return self._tag("form", self._some(lambda: self._remark(25)) + label)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(lambda: self._tag("div h4 b", self._words(2)))
            text = self._remark(100 if self._semantic or self._named else 30)
            if self._odds(0.2):
                text = self._box("div", CONTENT_WORDS, text)
            return self._box(
                "div li article", COMMENT_WORDS, author + text, self._odds(0.6)
            )

        heading = self._some(lambda: self._tag("h2 h3", self._words(2)))
        return self._box(
            "section div", COMMENT_WORDS, heading + self._repeat(build_comment, 1, 6)
        )

    def _wrapper(self, inner_html: str) -> str:
        if self._odds(0.15) and "<h1>" in inner_html:
            return self._box("div div form", BOILERPLATE_WORDS, inner_html)
        return self._box("div main", CONTENT_WORDS, inner_html, hinted=self._odds(0.4))

    def _box(
        self, tags: str, role_words: str, inner_html: str, hinted: bool = True
    ) -> str:
        """Build a container whose tag, class or id may signal its role, depending on page style."""
        if self._anonymous and role_words != CONTENT_WORDS:
            hinted = False
        tag = self._pick(tags) if hinted and self._odds(self._semantic) else "div"
        needs_name = tag in ("div", "section", "li") and (self._semantic or self._named)
        has_name = hinted and (needs_name or self._odds(self._named))
        if self._tabular and not has_name and self._odds(0.7):
            return f"{inner_html}<br>"
        name = self._pick(role_words) if has_name else ""
        if has_name and role_words != CONTENT_WORDS and self._odds(0.15):
            name = f"{self._pick(CONTENT_WORDS)}-{name}"
        if has_name and role_words == CONTENT_WORDS and self._odds(0.2):
            suffix = self._pick(self._chance.choice([BOILERPLATE_WORDS, COMMENT_WORDS]))
            name += f" {self._pick(MODIFIER_WORDS)}-{suffix}"
        attribute = (
            "id" if has_name and " " not in name and self._odds(0.3) else "class"
        )
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def _links(self, max_words: int) -> str:
        if self._odds(0.35):
            return self._repeat(lambda: self._link(max_words) + " | ", 2, 7)
        return self._tag(
            "ul", self._repeat(lambda: self._tag("li", self._link(max_words)), 1, 6)
        )

    def _link(self, max_words: int = 3) -> str:
        return self._tag("a", self._words(max_words))

    def _remark(self, max_words: int) -> str:
        if self._odds(0.5):
            return self._words(max_words)
        return self._repeat(lambda: self._tag("p", self._words(max_words)), 1, 2)

    def _line(self, max_words: int) -> str:
        self.lines.append(self._words(max_words))
        return self.lines[-1]

    def _words(self, max_words: int) -> str:
        """Generate placeholder text with a unique first word, so no two blocks are identical."""
        unique_word = f"{next(self._serial_numbers):x}" + "z" * self._chance.randrange(
            7
        )
        return unique_word + " lorem" * self._chance.randrange(max_words)

    def _tag(self, tags: str, inner_html: str) -> str:
        tag = self._pick(tags)
        return f"<{tag}>{inner_html}</{tag}>"

    def _pick(self, words: str) -> str:
        return self._chance.choice(words.split())

    def _some(self, *builders: Callable[[], str], odds: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._odds(odds))

    def _repeat(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _odds(self, probability: float) -> bool:
        return self._chance.random() < probability
