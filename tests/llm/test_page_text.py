import pytest

from runnel.llm import page_text as p
from runnel.llm.page_layouts import training_pages


@pytest.fixture(scope="module")
def model():
    return p.train_page_model()


def test_unseen_layouts(model):
    trees = [p.PageTree(page) for page in training_pages(100, seed=99)]
    right = sum(p.block_text(t, p.decode(t, model.margin(p.node_features(t))))
                == p.block_text(t, t.marked) for t in trees)
    assert right >= 95


def test_decoding_keeps_choices_consistent():
    tree = p.PageTree("<div><p>one</p><p>two</p></div><nav><p>three</p></nav>")
    # Elements: page, div, p, p, nav, p. The div is carried by its paragraphs,
    # the nav is not.
    kept = p.decode(tree, p.np.array([0, -1, 3, -2, -5, 2]))
    assert kept == [True, True, True, False, False, False]


# A made-up page with the usual parts around an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<nav class="menu"><ul><li><a href="/">Home</a><li><a href="/b">Blog</a></ul></nav>
<div class="cookie-notice"><p>We use cookies.</p><button>Fine</button></div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 line<br>goes on &lt;here&gt;.<p>Second paragraph with enough words to read.
<script>var x = "</p>";</script></article>
<div class="comments"><h3>Comments</h3><p>First!</p></div><footer>&copy; x</footer></body></html>"""


def test_documents(spark):
    df = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<<a<")],
                               "page_id long, url string, html string")
    df.createOrReplaceTempView("pages_in")
    got = {r.page_id: (r.text, r.n_chars) for r in p.extract_main_text(df).collect()}
    want = "A & B\nFirst bold line goes on <here>.\nSecond paragraph with enough words to read."
    assert got[1] == (want, len(want))
    assert got[2] == got[3] == ("", 0)
    assert p.extract_main_text(df.where("false")).count() == 0


# Made-up parts of pages, put together in layouts that real sites use.
NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">Blog</a></li><li><a href="/c">About us</a></li></ul></nav>'
SIDE = '<div class="sidebar"><h3>More</h3><ul><li><a href="/1">One thing</a></li><li><a href="/2">Other</a></li></ul></div>'
FOOT = "<footer>&copy; Example Press 2020</footer>"
COMMENTS = ('<div class="comments"><h3>Comments</h3><div class="comment"><b>Ann</b>'
            "<p>Great piece, thank you for writing it!</p></div></div>")
HEAD = "<h1>Rivers and boats</h1>"
LINES = [f"Paragraph {i} tells the reader something about rivers, boats and the people there." for i in range(4)]
TEXT = "".join(f"<p>{line}</p>" for line in LINES)


@pytest.mark.parametrize("body", [
    f'<body class="has-sidebar">{NAV}<article>{HEAD}{TEXT}</article>{SIDE}{FOOT}',
    f'<body><div id="top">{NAV}<article>{HEAD}{TEXT}</article>{FOOT}</div>',
    f'<body>{NAV}<div class="top-story">{HEAD}{TEXT}</div>{SIDE}{FOOT}',
    f'<body><form action="/x">{NAV}<article>{HEAD}{TEXT}</article>{FOOT}</form>',
    f"<body>{NAV}<div>{HEAD}{TEXT}</div>{FOOT}",
    f"<body><table><tr><td>{NAV}</td><td>{HEAD}{TEXT}</td></tr></table>{FOOT}",
    f"<body>{NAV}{HEAD}{TEXT}{FOOT}",
    f'<body>{NAV}<article><header class="entry-header">{HEAD}</header>{TEXT}</article>{FOOT}',
    f"<body>{NAV}<article>{HEAD}{TEXT}{COMMENTS}</article>{FOOT}",
    f"<body><header><h1>Example Press</h1>{NAV}</header><main>{HEAD}{TEXT}</main>{COMMENTS}{FOOT}",
], ids=["body named sidebar", "frame named top", "article named top", "form around page", "plain div",
        "table cell", "bare body", "entry header", "comments inside", "site header"])
def test_common_layouts(model, body):
    page = f"<html><head><title>T</title></head>{body}</body></html>"
    assert p.main_texts([page], model) == ["\n".join(["Rivers and boats", *LINES])]


def test_unclosed_tags_take_linear_time():
    """Every end tag looks for its element among 50,000 open ones."""
    tree = p.PageTree("<i><div>" + "<b>" * 50_000 + "</i>x" * 50_000)
    assert len(tree.tags) == 50_003 and len(tree.open) == 50_003
