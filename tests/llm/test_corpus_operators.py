"""Vectors, packing, quality rules, source mix and page text against plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedstar.llm import nearest_vectors as vector_search
from feedstar.llm.nearest_vectors import nearest_vectors
from feedstar.llm.packing import pack_texts
from feedstar.llm.page_text import extract_main_text, main_text
from feedstar.llm.source_mix import mix_sources
from feedstar.llm.text_outliers import judge_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_nearest_vectors_reach_the_true_ones(spark):
    rng = np.random.default_rng(4)
    values = np.repeat(rng.normal(size=(20, 16)), 60, axis=0) + rng.normal(scale=0.4, size=(1200, 16))
    values[100:130] = values[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1200, 50):
        score = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(1200), -score)) if i != q][:5]
        hits += len(set(best) & set(got[q]))
    assert len(got) == 24 and hits >= 0.9 * 24 * 5
    assert got[100] == [101, 102, 103, 104, 105]
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_nearest_vectors_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 50)
    values = np.random.default_rng(8).normal(size=(60_000, 64))
    column = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), 64).cast(pa.list_(pa.float64()))
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(60_000), "embedding": column}))
    got = defaultdict(set)
    for r in nearest_vectors(df, F.col("vec_id") % 1200 == 0).collect():
        got[r.query_id].add(r.vec_id)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = sum(len(got[q] & set(np.argsort(-(unit @ unit[q]))[1:6].tolist())) for q in range(0, 60_000, 1200))
    assert hits >= 0.9 * 50 * 5


def test_packed_pieces_rebuild_every_text(spark):
    from tokenizers import Tokenizer
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Hello,", "world.", "Ünï", "x's", "a#b##", "c-'s", "123", "<|endoftext|>", "QUICK!"]) for _ in range(rng.randrange(3000)))
             for _ in range(40)] + [None, "", "  "]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_texts(df, TOKENIZER).collect()
    tokenizer, by_text, by_sequence = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_text[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = [x for p in sorted(by_text[i], key=lambda p: p.start) for x in p.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for found in by_sequence.values():
        at = 0
        for p in sorted(found, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert pack_texts(df.limit(0), TOKENIZER).count() == 0


def test_statistics_and_outliers(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))) for _ in range(300)]
    texts += ["### " * 5 + texts[0].replace(" ", "$$$ "), "a b c " * 40, "x\nx\n\n x\n" + texts[1], None, "", "a a a a"]
    df = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_texts(df).collect()}
    for i, text in enumerate(texts):
        words, covered = WORD.findall(text or ""), set()
        seen = Counter(zip(words, words[1:], words[2:]))
        for j, w in enumerate(zip(words, words[1:], words[2:])):
            covered |= {j, j + 1, j + 2} if seen[w] > 1 else set()
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
    assert all(got[i].kept for i in range(300)) and not any(got[i].kept for i in (300, 301, 303, 304, 305))


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 40), rng.choice(["a", "b", "c", None, "small"] if i % 50 == 0 else ["a", "b", "c", None]))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df).collect()
    assert sorted(got) == sorted(mix_sources(df.repartition(7)).collect())
    total = {r.source: (r.source_size, r.target) for r in got}
    assert abs(sum(t for _, t in total.values()) - sum(r.size for r in got)) < 1
    for source, (size, target) in total.items():
        taken = sum(r.taken for r in got if r.source == source)
        assert abs(taken - target) <= 40 and target <= 3 * size + 1e-6
    assert mix_sources(df.limit(0)).count() == 0


def test_page_text(spark):
    page = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="cookie notice">ok?</div>
        <article><h1>A &amp; B</h1><p><b>First  line<br>goes on.<p>Second.</p><form>mail</form></article>
        <div id="comments"><p>I disagree with all of this, at length.</p></div><footer>&copy;</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(rows).collect()} == {1: "A & B\n\nFirst line goes on.\n\nSecond.", 2: "", 3: ""}
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_page_text_directly_under_body():
    text = [f"Part {i} tells " + "a long story " * 22 + "to its end." for i in range(15)]
    sections = ["<section>" + "".join(f"<p>{x}</p>" for x in text[i:i + 5]) + "</section>" for i in (0, 5, 10)]
    menu = "<div><a href=/>Home</a> <a href=/a>About us</a></div>"
    assert main_text(f"<body>{menu}{''.join(sections)}</body>") == "\n\n".join(text)
    assert main_text(f"<title>t</title>{menu}<h1>Title</h1><div>{sections[0]}</div>Loose end.") == "\n\n".join(["Title", *text[:5], "Loose end."])
    assert main_text(f"<body><h1>Title</h1><article>{sections[0]}</article><div>Imprint</div><article>{sections[1]}</article>") == "\n\n".join(["Title", *text[:10]])


def test_page_text_in_elements_with_telling_names():
    text = "It was a long day, and nobody had " + "slept " * 40
    page = f"""<body><div class="content has-sidebar"><h2 id="related-work">Related work</h2><p>{text}</p><h2 id="social">Social</h2>
        <section id="social-history"><p>{text}</p></section><div class="box related">More</div></div><div class="sidebar">Weather</div>"""
    assert main_text(page) == "\n\n".join(["Related work", text.strip(), "Social", text.strip()])
    assert main_text(f"<body><div class=promo><p>{text}</p></div><div class=ad>Buy</div>") == text.strip()
    assert main_text(f"<body><div><p>{text}</p></div><div id=comments><p>{text * 3}</p></div>") == text.strip()


ASIDES = ("comments-area comment-list user-comments cookie-banner ad-slot newsletter-signup sidebar-widget site-notice site_menu "
          "wp-comment-section").split()


def test_page_text_leaves_out_elements_by_parts_of_their_names():
    text = "Some words of an article that goes on. " * 4
    for name in ASIDES:
        aside = f'<div class="{name}"><p>{"Not a part of it at all. " * 3}</p></div>'
        assert main_text(f"<body><article><p>{text}</p>{aside}<p>{text}</p></article></body>") == f"{text.strip()}\n\n{text.strip()}", name
        assert main_text(f"<body><div><h1>Title</h1><p>{text}</p><p>{text}</p></div>{aside}</body>") == f"Title\n\n{text.strip()}\n\n{text.strip()}", name
    long = f'<div class="comment-list"><p>{text * 9}</p></div>'
    assert main_text(f"<article><h1>Title</h1><p>{text}</p>{long}</article>") == f"Title\n\n{text.strip()}"
    for name in ("no-comments", "with-sidebar", "post comments-open"):
        assert main_text(f'<body><div class="{name}"><h1>Title</h1><p>{text}</p></div>') == f"Title\n\n{text.strip()}", name


def test_page_text_of_broken_markup():
    text = "Some words of an article."
    for page in ("<p>{}</p><![foo[ x ]]>", "<![if IE]><p>{}</p><![endif]>", "<p>{}</p><!-- never ends <p>x</p>", "<p>{}</p><a href='x", "<p>{}</p></di",
                 "<p>{}</p><!doctype", "<script><!-- x </script><p>{}</p>"):
        assert main_text(page.format(text)) == text, page
    draw = random.Random(1)
    pieces = ["<", ">", "<!", "<![", "]]>", "<!--", "-->", "<?", "</", "<p>", "</p>", "<div class=", "'", '"', "&", "&#x110000;", "&#0;", "text ", "<script>",
              "</script>", "<article>", "</article>", "=", "/", "[", "CDATA[", "<table>", "<td>", "<li>", "\x00", "<title>", "<textarea>", "<svg>", "-", "é"]
    for _ in range(4000):
        assert isinstance(main_text("".join(draw.choices(pieces, k=draw.randrange(1, 25)))), str)
