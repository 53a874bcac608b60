"""Synthetic labelled HTML pages in common layouts, for training a content extractor without real labelled data.

Pages mark their sections with semantic tags, class names or neither, so the model has to learn text density and DOM
structure as well as names. The text is filler because the model never sees the words themselves.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tillwright.llm.dom import ATTRIBUTE_WORDS, LABEL_ATTRIBUTE, TAG_ROLES

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et a".split()


def generate_labelled_pages(
    spark: SparkSession, num_pages: int, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``page_id`` and ``html``, with the main content labelled ``data-main="1"``."""

    def generate_html(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            [generate_page(f"{seed}:{page_id}") for page_id in page_ids.to_pylist()],
            pa.string(),
        )

    return spark.range(num_pages).select(
        col("id").alias("page_id"),
        arrow_udf(generate_html, "string")("id").alias("html"),
    )


def generate_page(seed: str) -> str:
    """Generate one labelled page deterministically from ``seed``."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: str) -> None:
        self.random = random.Random(seed)
        self.semantic, self.named = self.random.choice(
            [(1, 0.1), (0.9, 0.7), (0, 1), (0.4, 0.8), (0, 0), (0.2, 0.3)]
        )
        self.paragraph_words = self.random.choice([6, 20, 50, 50, 120, 400])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def any_of(self, probability: float, *factories: Callable[[], str]) -> str:
        fragments = [factory() for factory in factories if self.chance(probability)]
        return "".join(self.random.sample(fragments, len(fragments)))

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                _FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        )

    def prose(self, length_hint: int | None = None) -> str:
        length_hint, punctuation = (
            length_hint or self.paragraph_words,
            self.random.choice([".", ".", ".", ",", ""]),
        )
        text = " ".join(
            self.words(1, min(length_hint, 20)) + punctuation
            for _ in range(self.random.randint(1, length_hint // 10 + 1))
        )
        return text + (
            f" {self.link(2)} {self.words(3, 9)}." if self.chance(0.15) else ""
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def tagged(self, tags: str, content: str) -> str:
        tag = self.random.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def blurb(self) -> str:
        return (
            self.prose(30)
            if self.chance(0.4)
            else self.some(lambda: self.tagged("p p div", self.prose(60)), 1, 2)
        )

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(max_words) + " | ", 2, 8)
        return self.tagged(
            "ul", self.some(lambda: self.tagged("li", self.link(max_words)), 2, 7)
        )

    def box(
        self,
        section_type: str,
        content: str,
        label: str = "",
        always_named: bool = False,
    ) -> str:
        """Wrap a section in a container element whose tag and class follow the page's markup style."""
        role = (
            self.random.choice(["article", "article", "main"])
            if section_type == "content"
            else section_type
        )
        has_semantic_tag = role in TAG_ROLES and self.chance(self.semantic)
        tag = (
            TAG_ROLES[role].split()[0]
            if has_semantic_tag
            else self.random.choice(["div", "div", "section"])
        )
        has_class = self.chance(
            self.named
            if has_semantic_tag
            else max(self.named, 0.8 * self.semantic, always_named)
        )
        class_parts = (
            [self.random.choice(ATTRIBUTE_WORDS[section_type].split())]
            if has_class
            else []
        )
        if has_class and self.chance(0.15):
            class_parts.append(self.random.choice(ATTRIBUTE_WORDS["content"].split()))
        if has_class and "<" not in content and self.chance(0.3):
            tag = "p"
        class_name = "-".join(class_parts)
        return (
            f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{content}</{tag}>'
        )

    def furniture(
        self, section_type: str, always_named: bool = False
    ) -> Callable[[], str]:
        """Return a factory that generates boilerplate of the given section type."""

        def make_heading() -> str:
            return self.tagged("h2 h3 h4", self.words(1, 3)) if self.chance(0.6) else ""

        def make_header() -> str:
            site_name = self.tagged(
                "h1 div div p", self.link() if self.chance(0.5) else self.words(1, 4)
            )
            return site_name + self.any_of(
                0.4,
                self.furniture("menu"),
                self.furniture("form"),
                lambda: self.prose(12),
            )

        def make_widget() -> str:
            return make_heading() + (
                self.links(8) if self.chance(0.6) else self.blurb()
            )

        factories = {
            "menu": self.links,
            "header": make_header,
            "footer": lambda: self.blurb() + self.any_of(0.4, self.links),
            "sidebar": lambda: self.some(make_widget, 1, 3),
            "notice": lambda: self.blurb()
            + self.any_of(0.5, self.link, lambda: self.tagged("button", "ok")),
            "advert": lambda: self.link(10) if self.chance(0.3) else self.blurb(),
            "form": lambda: make_heading()
            + self.any_of(0.5, self.blurb)
            + "<label>name</label><input><button>go</button>",
            "comment": lambda: make_heading() + self.comments(),
            "extra": lambda: (
                make_heading() + self.links(10)
                if self.chance(0.7)
                else self.words(2, 7)
            ),
        }
        return lambda: self.box(
            section_type, factories[section_type](), "0", always_named
        )

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        length_hint = self.random.choice([15, 60, 150])
        has_author = self.chance(0.7)
        has_reply_link = self.chance(0.4)
        outer_class, inner_class = (
            name if self.chance(self.named * 0.8) else ""
            for name in ("comment", "text")
        )

        def make_comment() -> str:
            body = self.some(lambda: self.tagged("p", self.prose(length_hint)), 1, 2)
            parts = (
                [
                    self.tagged(
                        "div p", self.link() if has_reply_link else self.words(1, 4)
                    )
                ]
                if has_author
                else []
            )
            parts += [
                f'<div class="{inner_class}">{body}</div>' if inner_class else body,
                self.link(1) if has_reply_link else "",
            ]
            return f'<{tag} class="{outer_class}">' + "".join(parts) + f"</{tag}>"

        return (
            self.tagged("ol", self.some(make_comment, 1, 6))
            if tag == "li"
            else self.some(make_comment, 1, 6)
        )

    def subheading(self) -> str:
        return self.tagged("h2 h3", self.words(1, 8))

    def passage(self) -> str:
        """Generate one block of an article body, or occasionally inline boilerplate."""

        def make_table_row() -> str:
            return self.tagged(
                "tr", self.some(lambda: self.tagged("td", self.words(1, 3)), 2, 3)
            )

        boilerplate_type = self.random.choice(
            ["advert", "advert", "extra", "sidebar", "form", "notice"]
        )
        factory_weights = {
            lambda: self.tagged("p", self.prose()): 30,
            lambda: f"<p><b>{self.prose()}</b><br>{self.any_of(0.5, self.prose)}</p>": 4,
            lambda: self.tagged("p", self.words(1, 4)): 2,
            self.subheading: 3,
            lambda: self.tagged(
                "ul ol", self.some(lambda: self.tagged("li", self.prose(15)), 2, 5)
            ): 2,
            lambda: self.tagged("blockquote pre figure", self.blurb()): 2,
            lambda: self.tagged("table", self.some(make_table_row, 1, 3)): 1,
            self.furniture(boilerplate_type, always_named=True): 3,
        }
        return self.random.choices(
            list(factory_weights), list(factory_weights.values())
        )[0]()

    def article(self) -> str:
        body = self.tagged("p", self.prose()) + self.some(
            self.passage, 0, self.random.choice([1, 4, 8, 8, 30])
        )
        if self.chance(0.25):
            tag = self.random.choice(["section", "section", "div"])
            body = self.tagged(tag, body) if self.chance(0.5) else body
            body += self.some(
                lambda: self.tagged(
                    tag, self.subheading() + self.some(self.passage, 1, 4)
                ),
                1,
                3,
            )
        if self.chance(0.15):
            prefix, suffix = self.random.choice([("<div>", "</div>"), ("", "<br>")])
            body = self.some(lambda: prefix + self.prose() + suffix, 2, 8)
        if self.chance(0.3):
            body = (
                ('<div class="entry-content">' if self.chance(self.named) else "<div>")
                + body
                + "</div>"
            )
        title = (
            self.tagged("h1 h1 h1 h2", self.words(1, 14)) if self.chance(0.92) else ""
        )
        if title.startswith("<h1") and self.chance(0.2):
            title = self.box(
                "header",
                title + self.any_of(0.4, self.furniture("extra", always_named=True)),
            )
        footer = self.any_of(
            0.1,
            *(
                self.furniture(section_type, True)
                for section_type in ("extra", "footer", "comment", "menu")
            ),
        )
        return title + body + footer

    def bare_article(self) -> str:
        """Generate an optional title and paragraphs with no container element."""
        title = (
            f'<h1 {LABEL_ATTRIBUTE}="1">{self.words(2, 14)}</h1>'
            if self.chance(0.8)
            else ""
        )
        return title + self.some(
            lambda: f'<p {LABEL_ATTRIBUTE}="1">{self.prose()}</p>', 1, 8
        )

    def page(self) -> str:
        article = (
            self.bare_article()
            if self.chance(0.1)
            else self.box("content", self.article(), "1")
        )
        if self.chance(0.08):
            return article
        before_article = self.any_of(
            0.25, self.furniture("advert"), self.furniture("menu")
        )
        after_article = self.any_of(
            0.3, *map(self.furniture, ("comment", "comment", "extra", "form", "advert"))
        )
        main_column = before_article + article + after_article
        if self.chance(0.4):
            main_column = (
                self.box("content", main_column)
                if self.chance(0.6)
                else self.tagged("div", main_column)
            )
        columns = [main_column, self.any_of(0.5, self.furniture("sidebar"))]
        self.random.shuffle(columns)
        content = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self.chance(0.08)
            else "".join(columns)
        )
        header = self.any_of(0.6, self.furniture("header"), self.furniture("menu"))
        notices = [self.any_of(0.2, self.furniture("notice")) for _ in range(2)]
        body = (
            notices[0]
            + header
            + self.wrapped(content)
            + self.any_of(0.85, self.furniture("footer"))
            + notices[1]
        )
        return f"<html><body>{self.wrapped(body)}</body></html>"

    def wrapped(self, content: str) -> str:
        """Randomly add styling wrappers whose class names, such as ``has-sidebar``, do not describe their content."""
        while self.chance(0.3):
            class_name = (
                self.random.choice(["has-sidebar", "fixed-nav", "with-ads", "form"])
                if self.chance(0.25)
                else ""
            )
            content = f'<div class="{class_name}">{content}</div>'
        return content
