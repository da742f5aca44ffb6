import html
import re
import time

import pytest

from seatledger.llm import queries
from seatledger.llm.html_extraction import extract_main_text
from seatledger.llm.page_outline import parse_outline
from tests.building import assert_rows
from tests.comparing import data_folder
from tests.llm.corpus import make_documents, generate_text, sample

SINGLE_PAGE_CASES = {
    "<p>a &amp; b&nbsp;&#233;\n  <b>c</b>d<br>e<p>&lt;p&gt; 1 < 2": "a & b é cd e\n<p> 1 < 2",
    "<script>'</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><p title='a>b'>yes": "yes",
    "<ul><li>1<li>2</ul>3<table><tr><td>4<td>5</table>": "1\n2\n3\n4\n5",
    "<header><h1>Site</h1></header><main><p>text</main><div>more site</div>": "text",
    "<article><header><h1>Title</h1>by me</header><p>Body <button>Share</button>text"
    "<aside>also</aside><div id='comments'><article>first!</article></div></article>"
    "<div>Teaser</div>": "Title\nBody text",
    "<form><div class='has-sidebar'><h1>Title</h1><p>A long body</p></div></form>"
    "<form>Sign up</form><div hidden>secret</div>": "Title\nA long body",
    "<nav><a href='/'>Never closed</a><article><h1>Title</h1><p>Body": "Title\nBody",
    "<div class='post-header'><h1>Title</h1></div><article class='tag-social'><p>Text</article>"
    "<p>And a good deal more": "Title\nText\nAnd a good deal more",
    "<main><aside><h1>Read also</h1></aside><p>Body</main>": "Body",
    "<nav><a href='/'>Home</a></nav><footer>end</footer>": "",
}


def make_pages(rows):
    return make_documents(rows, schema="page_id long, url string, html string")


def assert_texts(rows, expected):
    result = extract_main_text(make_pages(rows))
    assert_rows(
        result,
        [(page_id, url, text) for (page_id, url, _), text in zip(rows, expected)],
    )


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page_id, url, page in sample("pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_folder("sf0.01")), expected)


def test_entropy_detects_boilerplate_without_semantic_markup():
    notice = generate_text(0, 200)
    rows = []
    texts = []
    for page_id in range(40):
        # A third of the pages have the same article, and all articles end with the same line.
        seed = page_id if page_id % 3 else 99
        blocks = [
            generate_text(seed + 100, 5),
            generate_text(seed + 200, 40),
            "All rights reserved.",
        ]
        page = (
            f"<div><div>{notice}</div><div class='x1'>{generate_text(page_id % 2 + 300, 20)}</div>"
            f"<div><h2>{blocks[0]}</h2><p>{blocks[1]}<table><tr><td>{blocks[2]}</table>"
            "<p class='z'>Print this</div>"
            f"<div><a href='/next'>{generate_text(page_id + 400, 9)}</a></div>"
            f"<div class='y'>{generate_text(1, 30)}<div>{seed} views</div></div></div>"
        )
        rows.append(
            (page_id, f"http{'s' * (page_id % 2)}://News.example:80/{page_id}", page)
        )
        texts.append("\n".join(blocks))
    # The same text in the same position on another host is not boilerplate.
    rows.append((50, "http://other.example/", f"<div><div>{notice}</div></div>"))
    assert_texts(rows, [*texts, notice])


def test_single_page_hosts_use_markup_heuristics():
    rows = [
        (n, f"http://host{n}.example/", page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert_texts(rows, SINGLE_PAGE_CASES.values())


def test_edge_case_rows():
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    cases = [
        ((1, "http://a.example/1", None), ""),
        ((2, "http://a.example/2", ""), ""),
        ((None, None, "<p>nameless"), "nameless"),
        ((3, "http://b.example/", "<h1>twice</h1><div>over</div>"), "twice\nover"),
        ((3, "http://b.example/", "<h1>twice</h1><div>over</div>"), "twice\nover"),
        ((4, "not a url", "<p>" + "<p>".join(paragraphs)), "\n".join(paragraphs)),
        ((5, "http://c.example/", "<div>" * 5000 + "deep"), "deep"),
    ]
    assert_texts(*zip(*cases))


def test_empty_input():
    assert extract_main_text(make_pages([])).count() == 0


# Synthetic malformed markup designed to trigger regex backtracking.
@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", '<a b=">', "<!--", "<svg ", "</i>", "<b>"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_outline(piece * 100_000)
    assert time.process_time() - start_time < 5
