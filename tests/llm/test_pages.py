"""The web page operators on small made-up pages."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from martforge.llm import token_lengths
from martforge.llm.html_wrapper import RARE, Part, align, main_texts, merged_wrapper, page_blocks, page_wrapper
from martforge.llm.token_lengths import encoded_lengths, token_counter
from martforge.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]


def page(title: str, *blocks: str) -> str:
    return (
        f"<html><head><title>{title}</title><script>var x = '</p>';</script></head><body><nav><ul><li><a href='/'>Home</a><li><a href='/x'>More</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies.</div><article><h1>{title}</h1>{''.join(blocks)}</article>"
        "<section id=comments><p>Nice!</p></section><aside><p>Read also</p></aside><footer>&copy; us</footer></body>"
    )


def test_wrappers_have_optional_and_repeated_parts():
    one, two = (page_wrapper(page_blocks(x)) for x in ("<div><h1>A</h1><p>b</p></div>", "<div><h1>A</h1><img><p>b<p>c</div>"))
    one.parts = align(one.parts, two.parts)
    assert str(one.parts[0]) == "div(h1(#) img? p(#)+)"


def test_main_texts(spark):
    pages = [
        (1, "http://a.org/1", page("One", "<p>A &amp; <b>b</b>old<br>  line", "<p>x</p>")),
        (2, "http://a.org/2", page("Two", "<ul><li>i</li><li>ii</li></ul>")),
        (3, "http://b.org/", "<body><header>Site</header><div><p>Plain <i>te</i>xt</p><p>more</p></div><div class='sidebar'>side</div><form>Name</form></body>"),
        (4, "http://a.org/3", None),
        (5, None, ""),
        (6, None, "no markup < at all"),
        (7, "http://c.org/", "<p>" + "long " * 50_000),
    ]
    frame = spark.createDataFrame(pages + pages[:1], "page_id long, url string, html string").withColumn("text", F.lit("other"))
    rows = main_texts(frame).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(rows) == 8 and all(r.n_chars == len(r.text) for r in rows)
    assert texts == {
        1: "One\n\nA & bold line\n\nx",
        2: "Two\n\ni\n\nii",
        3: "Plain text\n\nmore",
        4: "",
        5: "",
        6: "no markup < at all",
        7: ("long " * 50_000).strip(),
    }
    assert main_texts(frame.limit(0)).count() == 0


def texts_of(spark, pages: list[tuple]) -> list[str]:
    rows = main_texts(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


def test_pages_without_a_mark_beside_marked_ones(spark):
    marked, plain = "<body><nav>Menu</nav><article>Marked</article></body>", "<body><nav>Menu</nav><div><p>Plain</p></div></body>"
    assert texts_of(spark, [(url, html) for url in ("http://a.org/", None) for html in (marked, plain)]) == ["Marked", "Plain"] * 2


def test_classes_of_what_holds_the_article(spark):
    article = "<div class='sidebar'>Side</div><article>Story<div class='share'>Share</div></article>"
    pages = [
        f"<html class='has-header'><body class='no-sidebar widget'>{article}</body></html>",
        f"<body><div class='layout sidebar'>{article}</div></body>",
        f"<body><form>{article}</form></body>",
        f"<body><main class='search'><div><div class='header widget'>{article}</div></div></main></body>",
        "<body><article class='post category-social'>Story</article></body>",
        "<body><div class='page sidebar'><div class='header'>Site</div><p>Story</p></div></body>",
        "<body><article>Story</article><div class='related'><article>Other</article></div></body>",
    ]
    assert texts_of(spark, [(f"http://h{i}.org/", html) for i, html in enumerate(pages)]) == ["Story"] * len(pages)


def test_constant_slots_beside_articles(spark):
    unlike = [f"<div>Site name</div><h1>Title {i}</h1><div><p>article {i}</p></div>" for i in range(4)]
    around = [f"<div>Site name<p>article {i}</p></div><h2>t{i}</h2><div><a href='/'>Home of all</a></div><h3>u{i}</h3><div>end {i}</div>" for i in range(4)]
    found = texts_of(spark, [("http://a.org/", x) for x in unlike] + [("http://b.org/", x) for x in around] + [("http://c.org/", "<p>Same page</p>")] * 3)
    assert found[:4] == [f"Title {i}\n\narticle {i}" for i in range(4)]
    assert found[4:8] == [f"article {i}\n\nt{i}\n\nu{i}\n\nend {i}" for i in range(4)]
    assert found[8:] == ["Same page"] * 3


def test_only_the_wrapper_tells_menu_from_article(spark):
    menu = "<div><div>Home</div><div>News</div><div>Contact us</div></div>"
    pages = [f"{menu}<div>{''.join(f'<div>Part {k} of story {i}</div>' for k in range(i % 3 + 1))}</div><div><div>Imprint</div></div>" for i in range(8)]
    want = ["\n\n".join(f"Part {k} of story {i}" for k in range(i % 3 + 1)) for i in range(8)]
    assert texts_of(spark, [("http://a.org/", html) for html in pages]) == want


def test_marked_parts_that_say_the_same_everywhere(spark):
    teaser = "<article><p>Join us today</p></article>"
    stories = [f"{teaser}<div><p>A long enough story about number {i}</p></div>" for i in range(4)]
    copies = [f"<div>View {i}</div><article><p>One article that was copied</p></article>" for i in range(4)]
    found = texts_of(spark, [("http://a.org/", x) for x in stories] + [("http://b.org/", x) for x in copies])
    assert found == [f"A long enough story about number {i}" for i in range(4)] + ["One article that was copied"] * 4


def test_notices_on_few_pages_of_a_large_host(spark):
    notice = "<section><p>We are closed on Monday</p></section>"
    pages = [f"<div><p>A story about number {i}</p></div>{notice if i % 25 == 7 else ''}" for i in range(100)]
    assert texts_of(spark, [("http://a.org/", html) for html in pages]) == [f"A story about number {i}" for i in range(100)]


def test_wrappers_of_very_unlike_pages_stay_small():
    draw = random.Random(3)

    def some(depth: int) -> str:
        tags = draw.choices(["p", "div", "ul", "h2", "table", "section"], k=draw.randint(1, 6))
        return "".join(f"<{tag}>{some(depth - 1) if depth and tag in ('div', 'section') else draw.random()}</{tag}>" for tag in tags)

    def parts(part: Part) -> int:
        return 1 + sum(map(parts, part.parts))

    pages = [page_wrapper(page_blocks(f"<h1>Title</h1><div>{some(3)}</div>")) for _ in range(1000)]
    usual = sum(map(parts, pages)) / len(pages)
    whole = pages[0]
    for one in pages[1:]:
        merged_wrapper(whole, one)
    assert parts(whole) <= RARE * usual
    assert [part.name for part in whole.parts] == ["h1", "div"] and list(whole.parts[0].says.values()) == [1000]


def test_very_deep_pages(spark):
    deep = "<div>" * 5_000 + "<p>in</p>" + "</div>" * 5_000 + "<nav>menu</nav><p>after</p>"
    assert texts_of(spark, [("http://a.org/", deep)] * 2) == ["in\n\nafter"] * 2


def test_urls_by_longest_rule_then_listing(spark):
    urls = {
        "https://Example.org/es/x?y": ("example.org/es/", "block"),
        "https://www.example.org/en/17#a": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"),
        "https://example.org": (None, "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://x.com/fr/": ("com/fr/", "allow"),
        "http://x.com/bad?q=1": (None, "block"),
        "http://x.com/bad2": (None, "allow"),
        "x.org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, None])], "page_id long, url string").withColumn("rule", F.lit(0))
    listed = spark.createDataFrame([("x.com/bad",), (None,), ("x.com/bad",)], "url string")
    rows = judge_urls(pages, RULES, listed).collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        assert (row.rule, row.verdict) == urls[[*urls, None][row.page_id]]
    assert judge_urls(pages.limit(0), RULES).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files of a tokenizer")
def test_encoded_lengths_follow_the_tokenizer(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "hello world"), (2, None), (3, ""), (4, "<|endoftext|>")], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in encoded_lengths(docs, ranks).collect()} == {1: 2, 2: 0, 3: 0, 4: 7}


def test_hosts_of_very_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 200_000 + "example.org/de/x")], "page_id long, url string")
    row = judge_urls(pages, [("example.org", "/de/", "block"), ("org", "/", "allow")]).select("page_id", "rule", "verdict").first()
    assert tuple(row) == (1, "example.org/de/", "block")


def test_long_white_space_counts_as_one_piece(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        count = token_counter(file.read())
    whole = re.compile("(?!)")
    for space in (" " * 100_003, "\n" * 100_001 + " \t" * 50, "\n\r" * 60_000):
        for text in (f"a{space}b", f"{space}'s", f"b {space}", f"a{space}\u00e9 {space}?"):
            long, token_lengths.LONG_SPACE = token_lengths.LONG_SPACE, whole
            try:
                want = count(text)
            finally:
                token_lengths.LONG_SPACE = long
            assert count(text) == want
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b")], "doc_id long, text string")
    assert encoded_lengths(docs, ranks).first()["n_tokens"] == 1_200_001
