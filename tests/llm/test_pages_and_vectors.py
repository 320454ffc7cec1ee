"""URL rules, main text and near vectors on small tables built here."""

from __future__ import annotations

import numpy as np

from riskloom.llm import main_text, near_vectors, url_rules


def test_longest_rule_wins(spark):
    urls = ["http://A.example.NET/en/x?q", "http://b.net", "https://example.com/de/1#a", "https://x.org/fr/",
            "https://xexample.com/de/1", "no url", None, "", "http://net/", "http://example.com/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_rules.judge_urls(pages, url_rules.RULES.items()).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("b.net", "", None, "allow")
    assert got[2][2:] == ("example.com/de/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4][2:] == got[9][2:] == (None, "allow")
    assert got[5] == got[6] == got[7] == ("", "", None, "allow") and got[8][2:] == ("net/", "block")


def test_article_text_without_the_rest(spark):
    def page(i: int, body: str) -> str:
        return (f"<html><head><title>Page {i}</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
                f"<div class='ad'>Buy more of this today, it is number {i}</div><article>{body}</article>"
                f"<footer>About us &copy;</footer></body></html>")
    bodies = [f"<h1>Title {i}</h1><p>Some <b>bold</b>er   text &amp; more\n of it {'word ' * (i % 9)}</p>"
              "<script>var x = '<p>no</p>';</script><p>End.</p>" for i in range(60)]
    rows = [(i, "u", page(i, b)) for i, b in enumerate(bodies)] + [(100, None, None), (101, "u", ""), (102, "u", "a < b")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(60):
        assert got[i] == f"Title {i} Some bolder text & more of it {'word ' * (i % 9)}End."
    assert got[100] == got[101] == "" and got[102] == "a < b"


def test_blocks_inside_an_article_stay_and_reader_comments_go():
    advert = "<div class='ad'>Buy more of this today, it is a very good thing to own</div>"
    page = "<body>{0}<article><h1>Title</h1><p>{1}</p>{2}<p>{1}</p></article>{0}<footer>About</footer></body>"
    weights = main_text.learn_tag_weights([page.format(advert, "word " * n, "") for n in range(5, 60)])

    def text(inner: str) -> str:
        pieces = main_text.page_pieces(page.format(advert, "some words of the article " * 5, inner))
        a, b = main_text.best_region(pieces, weights)
        return main_text.region_text(pieces[a:b])
    half = ("some words of the article " * 5).strip()
    assert text("<div>a block</div>") == f"Title {half} a block {half}"
    assert text("<div class='figure'><div>two</div> blocks</div>") == f"Title {half} two blocks {half}"
    comments = "<div class='comments'><div>First!</div><div><p>I disagree</p></div></div>"
    assert text(comments) == text("<section id=comment-list>Me too</section>") == f"Title {half} {half}"
    assert main_text.page_pieces("a<div class=comments>never closed") == [("", "a"), ("div.comments", "never closed")]


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(150, 32))
    near = base[:60] + rng.normal(size=(60, 32)) * 0.15
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:20]]).astype("f4")]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, vectors[0], None),
             (904, vectors[0][:5], 0), (None, vectors[0], 0), (905, [None] * 32, 0), (906, [], 0)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {r["vec_id"]: r for r in found.collect()}
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.arange(230)[:, None] % 2 == np.arange(230) % 2)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 50
    links = np.array([got[i]["n_links"] for i in range(230)])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.9 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 904, None, 905, 906))


def test_vectors_with_a_common_direction_fall_into_small_buckets():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5000, 64)) + 0.9
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = near_vectors.HammingTables(unit, len(unit), 0.93).keys(unit)
    met = [np.unique(column, return_counts=True)[1] for column in keys.T]
    assert np.mean([(n * (n - 1)).sum() / len(unit) for n in met]) < 20
