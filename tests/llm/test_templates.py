"""Tests for HTML text extraction and boilerplate removal. All pages are synthetic."""

import html
import random
import re

import pytest

from quotelake.llm import queries
from quotelake.llm.templates import extract_text
from tests.llm.support import (
    NO_BROADCASTS,
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows, settings

pytestmark = pytest.mark.usefixtures("spark")

LONG_SENTENCE = "A sentence that is long enough to outweigh a menu."

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text < 3 & more": "just text < 3 & more",
    "<p> A &amp;amp; b\n\t&#233;&#x41;&nbsp;c<br>d<b>e</b> <i>f</i></p><p> </p><P>&lt;p&gt;": (
        "A &amp; b éA c de f\n\n<p>"
    ),
    '<title>T</title><style>p{}</style><script>var t="</p><p>";</script><!-- <p>x --><p title="a>b">Text': (
        "Text"
    ),
    "<ul><li>One<li>Two<ul><li>Three</ul></ul><table><tr><td>A<td>B<tr><td>C</table>": (
        "One\n\nTwo\n\nThree\n\nA\n\nB\n\nC"
    ),
    f"<header>Top</header><nav>Menu</nav><p>{LONG_SENTENCE}<aside>Ad</aside><form>Name</form><footer>End</footer>": (
        LONG_SENTENCE
    ),
    "<div>Outside</div><article><header><h1>Title</h1></header><p><b>Open<br><p>Next</article>": (
        "Title\n\nOpen\n\nNext"
    ),
    '<article><p>Text<div class="ad-slot">Buy</div>More<section id="comments"><article>Hi</article>': (
        "Text\n\nMore"
    ),
    '<main><p>Text</p></main><div class="comments"><article><p>Hi</p></article></div>': "Text",
    '<body class="has-sidebar"><form><article class="tag-social"><h1>Title</h1><p>Text</article></form>': (
        "Title\n\nText"
    ),
    '<p>Press <button><b>here</b></button>on<span hidden>x</span> <svg/>it<p style="display: none">No': (
        "Press on it"
    ),
    f'<div><a href="/">Home</a> <a href="/b">About</a></div><div><p>{LONG_SENTENCE}</p><p>{LONG_SENTENCE}</p></div>': (
        f"{LONG_SENTENCE}\n\n{LONG_SENTENCE}"
    ),
    "<article><p>Cut off in a <a href='x": "Cut off in a",
    "</div></p>" + "<div>" * 5000 + "Deep": "Deep",
    "<article>" + "<p>Again</p>" * 50_000: "\n\n".join(["Again"] * 50_000),
}


def pages(records):
    return table(
        "page_id long, url string, html string",
        ((n, *record) for n, record in enumerate(records)),
    )


def test_pages_without_host_are_extracted_using_markup_only():
    actual = rows(
        extract_text(pages((None, page) for page in SINGLE_PAGE_CASES)),
        "page_id",
        "text",
    )
    assert [text for _, text in actual] == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("overrides", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_removes_unmarked_subtrees_only_when_repeated_on_same_host(spark, overrides):
    rng = random.Random(0)
    header, footer, quotation, *ads = (prose(rng, 8) for _ in range(6))
    records, expected = [], []

    def add_page(
        host: str, paragraphs: list[str], has_known_template: bool = True
    ) -> None:
        ad = ads[len(records) % 3]
        content = "".join(f"<p>{text}</p>" for text in paragraphs)
        page = f"<div>{header}</div><div>{content}<div><p>{footer}</p></div></div><div>{ad}</div>"
        records.append((f"https://{host}/{len(records)}", page))
        expected.append(
            "\n\n".join(
                paragraphs if has_known_template else [header, *paragraphs, footer, ad]
            )
        )

    duplicate_paragraphs = [prose(rng, 50), prose(rng, 50)]
    for n in range(30):
        add_page(
            "Big.example" if n % 2 else "big.example",
            [prose(rng, 80), quotation if n < 12 else prose(rng, 9)],
        )
    for _ in range(300):
        add_page("big.example", duplicate_paragraphs)
    add_page("small.example", duplicate_paragraphs, has_known_template=False)

    with settings(spark, overrides):
        extracted = extract_text(
            with_conflicting_columns(pages(records), "text", "host")
        )
        actual = extracted.toArrow().sort_by("page_id").to_pylist()
    assert [row["text"] for row in actual] == expected
    assert [row["n_template_blocks"] for row in actual] == [3] * 330 + [0]
    assert preserves_conflicting_columns(actual)


def test_handles_empty_input_and_duplicate_rows():
    assert extract_text(pages([])).isEmpty()
    duplicates = table(
        "page_id long, url string, html string",
        [(None, "http://a.example/", "<p>Text")] * 20,
    )
    assert rows(extract_text(duplicates), "text") == [("Text",)] * 20


def test_query_extracts_exactly_the_article_blocks(spark, export):
    expected = []
    for page_id, url, page in rows(queries.read_corpus(spark, export, "pages")):
        article = "".join(re.findall("(?s)<article>(.*?)(?:</article>|$)", page or ""))
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page_id, url, text, len(text)))
    extracted = rows(queries.page_texts(spark, export))
    assert [row[:4] for row in extracted] == expected
    assert sum(row[4] for row in extracted) > 0
