import random
import time

import pytest

from trendwise.llm.main_text import DEFAULT_WEIGHTS, best_stretch, extract_text, learn_weights, main_texts

# Made-up pages around the same article.
ARTICLE = "<h1>Big &amp; small</h1><p>First   line<br>goes <b>o</b>n.</p>\n<p>Second <a href='/x>y'>link</a> 1 &lt; 2&nbsp;!</p>"
TEXT = "Big & small\nFirst line goes on.\nSecond link 1 < 2 !"
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul></nav>"


@pytest.mark.parametrize("page, expected", [
    (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article>{ARTICLE}</article><footer>&copy; me</footer></body></html>", TEXT),
    (f"<body class='has-sidebar'><header><p>Our site of many words</p></header><main>{ARTICLE}<aside><p>Read this too</p></aside></main></body>", TEXT),
    (f"<div class='cookie-notice'><p>We use cookies, do you agree?</p></div><div id=content>{ARTICLE}</div><div class='sidebar'><p>More of it</p></div>", TEXT),
    (f"<article>{ARTICLE}<form><p>Write to us</p></form><div class=\"ad\"><p>Buy now</p></div><section id='comments'><p>Nice one!</p></section></article>", TEXT),
    (f"<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><article>{ARTICLE}", TEXT),
    ("<p>One<p>Two<ul><li>Three<li>Four</ul>", "One\nTwo\nThree\nFour"),
    ("plain words only", "plain words only"), ("a < b and <3", "a < b and <3"),
    ("<p title=\"broken>Text</p>", "Text"), ("", ""), (None, ""), ("<p></p>", ""), ("<!-- open", ""), ("</div></p>x", "x"),
    ("<p>" + "word " * 200_000 + "</p>", ("word " * 200_000).strip()),
])
def test_extract(page, expected):
    assert extract_text(page, DEFAULT_WEIGHTS) == expected


LIST = "<ul>" + "".join(f"<li>Point {i} of the list</li>" for i in range(8)) + "</ul>"
LIST_TEXT = "\n".join(f"Point {i} of the list" for i in range(8))
COMMENTS = "<section class='comments'><article class='comment'><p>Nice one, I say!</p></article><article><p>Me too.</p></article></section>"


@pytest.mark.parametrize("page, expected", [
    (f"<body><form id='aspnet'>{MENU}<article>{ARTICLE}</article><div class='ad'><p>Buy</p></div></form></body>", TEXT),
    (f"<body><form id='aspnet'><div>{ARTICLE}{ARTICLE}</div></form></body>", f"{TEXT}\n{TEXT}"),
    (f"<div class='page has-banner'>{MENU}<article class='share banner'>{ARTICLE}<form>Write to us</form></article></div>", TEXT),
    (f"<body>{MENU}<article>{ARTICLE}{LIST}</article>{COMMENTS}</body>", f"{TEXT}\n{LIST_TEXT}"),
    (f"<body>{MENU}<article><p>Before.</p>{LIST}<p>After it all.</p>{COMMENTS}</article></body>", f"Before.\n{LIST_TEXT}\nAfter it all."),
    (f"<article><p data-x=\"{'a > b ' * 2000}\">One</p><p {' '.join(f'a{i}=\"{i}>\"' for i in range(200))}>Two</p></article>", "One\nTwo"),
])
def test_layouts_around_and_inside_the_article(page, expected):
    # Weights as learned where nothing good stands in forms and banners.
    weights = DEFAULT_WEIGHTS | {"form": -4.0, ".banner": -4.0, ".share": -4.0}
    assert extract_text(page, weights) == expected


def test_the_scan_finds_the_best_stretch():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([-3, -1, 0, 1, 2]) for _ in range(rng.randint(0, 12))]
        first, last = best_stretch(scores)
        assert sum(scores[first:last]) == max(sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1))


def test_lists_are_not_held_against_an_article(spark):
    """Only the menus of the labelled pages have lists; a page without the mark keeps the list that ends its article."""
    filler = "".join(f"<p>Sentence {i} of the text.</p>" for i in range(9))
    marked = [(i, f"<body>{MENU}<article>{filler}</article></body>") for i in range(30)]
    weights = learn_weights(spark.createDataFrame(marked, "page_id long, html string"))
    assert extract_text(f"<body>{MENU}<div>{filler}{LIST}</div></body>", weights).endswith(LIST_TEXT)


@pytest.mark.parametrize("piece", ['<p title="', "<div>", "<", "<b>x</i>", "<!", "<p <", "&", "<p class='a'>x"])
def test_odd_markup_takes_linear_time(piece):
    started = time.process_time()
    extract_text(piece * 30_000 + "x", DEFAULT_WEIGHTS)
    assert time.process_time() - started < 8


def test_weights_follow_the_templates(spark):
    """Where some pages mark the article, pages of the same template without the mark profit."""
    filler = "".join(f"<p class='para'>Sentence {i} of the text.</p>" for i in range(9))
    around = "<div class='zz9'><p>Latest stories from all over the place today</p></div>"
    marked = [(i, f"<body>{around}<article>{filler}</article>{around}</body>") for i in range(30)]
    pages = spark.createDataFrame([*marked, (99, f"<body>{around}<div>{filler}</div>{around}</body>"), (100, None)], "page_id long, html string")
    weights = learn_weights(pages)
    assert weights[".zz9"] < 0 < weights[".para"]
    expected = "\n".join(f"Sentence {i} of the text." for i in range(9))
    rows = {r.page_id: r for r in main_texts(pages, weights).collect()}
    assert all(rows[i].text == expected and rows[i].n_chars == len(expected) for i in (0, 29, 99))
    assert rows[100].text == "" and rows[100].n_chars == 0


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert learn_weights(pages) == DEFAULT_WEIGHTS
    assert main_texts(pages, DEFAULT_WEIGHTS).count() == 0
