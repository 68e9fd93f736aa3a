"""Generate synthetic training pages for the default extractor in a variety of common layouts.

Pages that can be labelled automatically are the easy cases and do not generalize to the rest of the
web. These pages use semantic tags, descriptive class names or neither, plus misleading names.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanlens.runtime import register_pickle_by_value

# HTML templates for a paragraph.
BLOCK_TEMPLATES = (
    "<p>{}</p>",
    "{}<br><br>",
    "<div>{}</div>",
    "<div class=par>{}</div>",
    "<div class=unit><div><p>{}</p></div></div>",
)

# Maps each page part to its semantic tag and commonly used class names.
BOILERPLATE_PARTS = {
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "masthead": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer site-footer page-foot legal copyright"),
    "sidebar": ("aside", "sidebar side-col widget-area related-posts right-rail"),
    "notice": ("div", "cookie-banner notice consent alert popup"),
    "advert": ("div", "ad ad-slot advert sponsored promo-box"),
    "share": ("div", "share social-links tags related share-this related-reads"),
    "byline": ("div", "byline post-meta"),
    "form": ("form", "newsletter search signup subscribe"),
    "comments": ("section", "comments comment-list comments-area user-comments"),
    "comment": ("article", "comment reply comment-body"),
    "main": ("main", "main content-area page-content"),
    "article": ("article", "article post story entry content"),
    "heading": ("header", "entry-header post-header headline"),
    "body": ("div", "article-body entry-content story-text prose"),
}

# Class names and ids for main content that contain a boilerplate keyword.
MISLEADING_NAMES = """
    side-dishes related-species social-history market-share legal-status search-algorithms
    rail-transport tasting-menu meta-analysis informed-consent celestial-navigation
""".split()
MISLEADING_ANCHORS = [*MISLEADING_NAMES, "discussion", "ad-hoc-methods", "cookie-dough"]


def generate_synthetic_pages(
    spark: SparkSession, first_seed: int, n_pages: int
) -> DataFrame:
    """Return synthetic pages with their `html` and ground-truth main `text`."""

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(
                *(PageGenerator(seed).page() for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch({"html": html, "text": text})

    seeds = spark.range(first_seed, first_seed + n_pages)
    return seeds.mapInArrow(render_pages, "html string, text string")


class PageGenerator:
    """Generates one page from a seed and records its main text as the ground truth."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.naming = self.random.choice(
            ["tags", "tags", "classes", "classes", "none", "mixed"]
        )
        self.in_table = self.chance(0.3 if self.naming == "none" else 0.06)
        self.main: list[str] = []

    def page(self) -> tuple[str, str]:
        if self.chance(0.06):
            return self.section(self.random.choice(BLOCK_TEMPLATES[:2])), " ".join(
                self.main
            )
        content = self.article() if self.naming == "none" or self.chance(0.95) else ""
        content = self.some(0.15, self.menu, self.advert) + content
        content += self.some(0.2, self.share, self.advert, self.form) + self.some(
            0.4, self.comments
        )
        if self.chance(0.4) and not self.in_table:
            content = self.part("main", content)
        columns = [content, self.some(0.6, self.sidebar)]
        self.random.shuffle(columns)
        if self.in_table:
            columns = [self.links(2), *columns, self.some(0.6, self.prose)]
            cells = "".join(f"<td>{column}</td>" for column in columns)
            columns = [
                f"<table><tr>{cells}<tr><td>{self.some(0.6, self.prose)}</table>"
            ]
        body = self.some(0.3, self.notice, self.advert) + self.some(
            0.7, self.masthead, self.menu
        )
        body += (
            "".join(columns)
            + self.some(0.9, self.footer)
            + self.some(0.15, self.notice)
        )
        if self.chance(0.3):
            wrapper = self.random.choice(
                ["div", "div", "div class='page sidebar-left'", "form"]
            )
            body = f"<{wrapper}>{body}</{wrapper.split()[0]}>"
        head = f"<head><title>{self.words(2, 8)}</title><script>load('<p>')</script></head>"
        return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", " ".join(
            self.main
        )

    def article(self) -> str:
        heading_tag = self.random.choice(["h1"] * 5 + ["h2", ""])
        header = (
            f"<{heading_tag}>{self.kept(1, 12)}</{heading_tag}>" if heading_tag else ""
        )
        if self.naming != "none":
            header += self.some(0.25, self.byline)
        if heading_tag and self.chance(0.2):
            header = self.part("heading", header)
        block_template = self.random.choice(BLOCK_TEMPLATES[:1] * 5 + BLOCK_TEMPLATES)
        n_sections = self.random.choice([1] * 6 + [2, 4])
        sections = [self.section(block_template) for _ in range(n_sections)]
        if n_sections > 1:
            wrapper = self.random.choice(["section", f"div class={self.code()}"])
            sections = [
                f"<{wrapper}>{inner_html}</{wrapper.split()[0]}>"
                for inner_html in sections
            ]
        body = "".join(sections) + self.some(
            0.15, self.chapter, self.chapter, self.chapter
        )
        if self.chance(0.35):
            body = self.part("body", body)
        body += self.some(0.15, self.share)
        if self.naming in ("tags", "classes"):
            body += self.some(0.12, self.footer, self.comments)
        if self.chance(0.1):
            return header + self.part("article", body)
        omit_wrapper = self.chance(0.6 if self.in_table else 0.08)
        return header + body if omit_wrapper else self.part("article", header + body)

    def section(self, block_template: str) -> str:
        blocks = []
        for _ in range(self.random.choice([1, 2, 3, 5, 8, 12])):
            min_words, max_words = self.random.choice(
                [(1, 5), (5, 25), (20, 90), (20, 90)]
            )
            text = self.kept(min_words, max_words, marked=True)
            blocks.append(block_template.format(text))
            blocks.append(self.some(0.18, self.insert))
            if self.naming in ("tags", "classes"):
                blocks.append(
                    self.some(0.03, self.advert, self.sidebar, self.form, self.notice)
                )
        return "".join(blocks)

    def chapter(self) -> str:
        """Generate an article section with an anchor id on the section or its heading."""
        anchor = f' id="{self.random.choice([*MISLEADING_ANCHORS, self.code()])}"'
        section_attr, heading_attr = (anchor, "") if self.chance(0.7) else ("", anchor)
        heading = (
            f"<h2{heading_attr}>{self.kept(1, 4)}</h2>" if self.chance(0.85) else ""
        )
        return f"<section{section_attr}>{heading}{self.section(BLOCK_TEMPLATES[0])}</section>"

    def insert(self) -> str:
        opening, template, closing, max_items = self.random.choice(
            [
                ("", "<h2>{}</h2>", "", 1),
                (
                    "",
                    f"<h3 id={self.random.choice(MISLEADING_ANCHORS)}>{{}}</h3>",
                    "",
                    1,
                ),
                (
                    "",
                    f"<p class={self.random.choice(MISLEADING_NAMES)}>{{}}</p>",
                    "",
                    1,
                ),
                ("", "<pre>{}</pre>", "", 1),
                ("<blockquote>", "<p>{}</p>", "</blockquote>", 2),
                ("<ul>", "<li>{}", "</ul>", 5),
                ("<table>", "<tr><td>{}</td></tr>", "</table>", 4),
                (
                    "<figure><img src=a.png>",
                    "<figcaption>{}</figcaption>",
                    "</figure>",
                    1,
                ),
            ]
        )
        items = [
            template.format(self.kept(1, 14))
            for _ in range(self.random.randint(1, max_items))
        ]
        return opening + "".join(items) + closing

    def masthead(self) -> str:
        template = self.random.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<p>{}</p>"]
        )
        if self.naming in ("tags", "classes") and self.chance(0.2):
            template = "<h1>{}</h1>"
        inner_html = template.format(self.words(1, 6)) + self.some(
            0.4, self.menu, self.form
        )
        return self.part("masthead", inner_html)

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def share(self) -> str:
        return self.part("share", self.some(0.4, self.caption) + self.links(7))

    def byline(self) -> str:
        return self.part(
            "byline", f"{self.words(1, 3)} <a href=/>{self.words(2, 2)}</a>"
        )

    def sidebar(self) -> str:
        inner_html = self.some(0.6, self.caption, self.prose) + self.some(
            0.7, lambda: self.links(9)
        )
        return self.part("sidebar", inner_html)

    def notice(self) -> str:
        button = self.random.choice(["", "<button>OK</button>", "<a href=/>More</a>"])
        if self.chance(0.15):
            return f"<div style='display: none'>{self.prose()}</div>"
        return self.part("notice", self.prose() + button)

    def advert(self) -> str:
        template = self.random.choice(["{}", "<a href=/>{}</a>"])
        return self.part("advert", template.format(self.prose()))

    def form(self) -> str:
        controls = f"<label>{self.words(1, 4)}</label><input name=q><button>Go</button>"
        return self.part("form", self.some(0.5, self.prose) + controls)

    def footer(self) -> str:
        copyright_html = self.random.choice(["", f"<p>&copy; {self.words(2, 12)}</p>"])
        return self.part(
            "footer", self.some(0.5, lambda: self.links(2), self.prose) + copyright_html
        )

    def comments(self) -> str:
        template = self.random.choice(
            [self.part("comment", "{}"), "<div>{}</div>", "{}"]
        )
        author_template = self.random.choice(
            ["<b>{}</b>", "<div><a href=/>{}</a></div>", "<h4>{}</h4>", ""]
        )
        items = [
            template.format(
                f"{author_template.format(self.words(1, 2))}<p>{self.words(3, 80)}</p>"
            )
            for _ in range(self.random.randint(1, 7))
        ]
        return self.part("comments", self.some(0.6, self.caption) + "".join(items))

    def caption(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def prose(self) -> str:
        return self.random.choice(["{}", "<p>{}</p>"]).format(self.words(3, 45))

    def links(self, max_words: int) -> str:
        n_links = self.random.randint(2, 7)
        links = [
            f"<a href='/{k}'>{self.words(1, max_words)}</a>" for k in range(n_links)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def part(self, role: str, inner_html: str) -> str:
        tag, names = BOILERPLATE_PARTS[role]
        naming = self.naming
        if naming == "mixed":
            naming = self.random.choice(["tags", "classes", "none"])
        if naming == "none":
            return f"<div{self.some(0.7, lambda: f' class={self.code()}')}>{inner_html}</div>"
        tag = tag if naming == "tags" else "div"
        attr = f' {self.random.choice(["class", "id"])}="{self.random.choice(names.split())}"'
        needs_attr = tag == "div" or self.chance(0.8 if tag == "section" else 0.3)
        return f"<{tag}{attr if needs_attr else ''}>{inner_html}</{tag}>"

    def kept(self, min_words: int, max_words: int, marked: bool = False) -> str:
        words = self.words(min_words, max_words).split()
        self.main += words
        if marked and self.chance(0.35):
            start = self.random.randrange(len(words))
            template = self.random.choice(
                ["<a href=/x>{}</a>", "<span class=share>{}</span>"]
            )
            words[start : start + 4] = [
                template.format(" ".join(words[start : start + 4]))
            ]
        return " ".join(words)

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.code() for _ in range(self.random.randint(min_words, max_words))
        )

    def code(self) -> str:
        return f"x{self.random.getrandbits(self.random.choice([8, 16, 24])):o}"[:7]

    def some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability


register_pickle_by_value(__name__)
