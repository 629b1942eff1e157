"""Classifiers on made-up labelled texts, page text and chat logs."""

from __future__ import annotations

import random

import pytest

from panelflow.llm import byte_quality, chats, page_text, toxicity


def labelled(spark):
    """Made-up texts: bad ones hold one of two telling words, poor ones are shouted."""
    draw = random.Random(3)
    rows = []
    for k in range(600):
        words = [draw.choice("alpha beta gamma delta omega sigma kappa lambda".split()) for _ in range(30)]
        if k % 3 == 0:
            words[draw.randrange(30)] = draw.choice(["grumble", "snarl"])
        text = " ".join(words)
        rows.append((k, text.upper() + "!!" if k % 4 == 0 else text, int(k % 4 != 0), int(k % 3 == 0)))
    rows += [(600, None, None, None), (601, "", 1, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality", "toxic")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    for score, label in ((toxicity.score_toxicity, "toxic"), (byte_quality.score_quality, "quality")):
        rows = score(docs, labels).join(labels, "doc_id").where("held_out and text is not null" if "text" in labels.columns else "held_out").collect()
        right = [r["predicted"] == r[label] for r in rows if r[label] is not None]
        assert len(rows) > 80 and sum(right) >= 0.95 * len(right)
        assert all(0 <= r["score"] <= 1 for r in rows)


def test_page_text(spark):
    menu = "Welcome to the pages of our small and friendly town library"
    plain = "<body><div>{}</div><div>{}</div></body>"
    rows = [(k, "http://town.example/x", plain.format(menu, f"Story number {k} tells something &amp; more")) for k in range(4)]
    marked = "<title>t</title><nav><ul><li>Home</ul></nav><article><h1>A  b</h1><p>one<br>two <b>th</b>ree<p>four</article><div class='comments'>no</div><footer>f"
    rows += [(4, "http://other.example/", marked), (5, None, None), (6, "", "<article>cut &lt;")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(4)] == [f"Story number {k} tells something & more" for k in range(4)]
    assert (got[4], got[5], got[6]) == ("A b\none two three\nfour", "", "cut <")


def page_texts(spark, rows):
    return {r["page_id"]: r["text"] for r in page_text.extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_repeated_passages_decide_in_marked_pages_too(spark):
    """Made-up pages: a notice inside articles, a teaser card beside a plain body, and copies of one article."""
    notice = "Sign our petition today and help to save the old mill."
    own = [" ".join(f"w{k}x{i}" for i in range(20)) + "." for k in range(4)]
    rows = [(k, "http://a.example/", f"<article><p>{own[k]}</p><p>{notice}</p><p>More: {own[k]} {notice}</p></article>") for k in range(4)]
    rows += [(4, "http://b.example/", f"<div>{own[0]}</div><article>Read this</article>")]
    rows += [(k, "http://c.example/", f"<article>{own[1]}</article>") for k in range(5, 9)]
    rows += [(9, "http://d.example/", f"<div>{own[2]}</div>")] * 4
    got = page_texts(spark, rows)
    assert [got[k] for k in range(4)] == [f"{x}\nMore: {x}" for x in own]
    assert got[4] == f"{own[0]}\nRead this"
    assert [got[k] for k in range(5, 10)] == [own[1]] * 4 + [own[2]]


@pytest.mark.parametrize("shard", [5, 256])
def test_articles_lose_only_what_most_pages_have(spark, monkeypatch, shard):
    """Made-up host of 40 pages: three articles share a sentence, most hold a notice, and a page stands there twice."""
    monkeypatch.setattr(page_text, "SHARD_PAGES", shard)
    shared, notice = "This sentence is quoted by three different pages of the host.", "Please support our library with a small gift this year."
    own = [" ".join(f"w{k}x{i}" for i in range(20)) + "." for k in range(40)]
    texts = [f"{own[k]} {shared}" if k < 3 else own[k] for k in range(40)]
    rows = [(k, "http://a.example/", f"<article><p>{texts[k]}</p>{f'<p>{notice}</p>' if k % 10 else ''}</article>") for k in range(40)]
    assert page_texts(spark, rows + rows[:1]) == dict(enumerate(texts))
    assert page_texts(spark, []) == {}


def test_names_count_whole_and_articles_are_reached():
    """Made-up pages whose containers have names that resemble menus and the like."""
    for around in ("div class='content has-sidebar'", "div id=page-with-menu", "div class=sidebar", "form", "div class=menu><div class=ad"):
        name = around.split()[0]
        page = f"<nav>no</nav><{around}><p>lead</p><article>one<section class='related-work'>two</section></article></{name}>"
        assert page_text.page_blocks(page) == (["lead", "one", "two"], [False, True, True])
    comments = "<article>one</article><ol class='comment-list'><li><article>no</article></ol><div class='ad'>no</div><p>two"
    assert page_text.page_blocks(comments) == (["one", "two"], [True, False])


def test_host_size_changes_no_verdict(spark, monkeypatch):
    """Made-up host whose notice stands on 4 of 60 pages, dealt into many shards."""
    monkeypatch.setattr(page_text, "SHARD_PAGES", 5)
    notice = "<div>This part of the site is closed until next spring</div>"
    own = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(60)]
    got = page_texts(spark, [(k, "http://a.example/", f"{notice if k % 15 == 0 else ''}<div>{own[k]}</div>") for k in range(60)])
    assert [got[k] for k in range(60)] == own


def test_only_maximal_chats_stay(spark):
    """Made-up logs: 1 begins 2, 3 repeats 2, 4 differs, 5 has nulls."""
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yo"), (3, 0, "user", "hi"), (3, 1, "bot", "yo"), (4, 0, "user", "hey"), (5, None, None, None), (None, 1, "user", "x")]
    got = {r["conv_id"]: r["text"] for r in chats.render_maximal_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {2: "<|user|>\nhi\n<|bot|>\nyo\n", 4: "<|user|>\nhey\n", 5: "<||>\n\n"}
