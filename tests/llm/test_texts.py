from __future__ import annotations

import collections
import math
import os
import random
import re
from zlib import crc32

from pyspark.sql import functions as F

from feedmart.llm.chat import format_chats, read_chats
from feedmart.llm.decontaminate import find_phrases
from feedmart.llm.html_text import extract_text
from feedmart.llm.language_model import score_texts
from feedmart.llm.line_dedup import delete_repeated_lines, repeated_runs
from feedmart.llm.toxicity import letter_model, restore, toxic_documents_job, toxicity_scores
from tests.llm.helpers import ODD_TEXTS, documents, fold, words


def test_repeated_runs_of_lines_match_a_plain_search(spark):
    rng = random.Random(5)
    lines = ["a b c", "d", "e f", "", "  ", "g h i j k", "l", "m n", "o p q r s t u v w x y z"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(80)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("cuts", F.lit(1))
    got = [r.text for r in delete_repeated_lines(table, 9).orderBy("doc_id").collect()]
    seen, expected = set(), []
    for text in texts:
        all_lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(all_lines) if x.split()]
        gone, runs = set(), []
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                runs.append((a, tuple(tuple(all_lines[k].split()) for k in filled[a : b + 1])))
        for a, run in runs:  # in order of their start, so that a run can repeat one from earlier in its text
            if run in seen and sum(map(len, run)) >= 9:
                gone.update(filled[a : a + len(run)])
            seen.add(run)
        gone |= {k for a, b in zip(filled, filled[1:], strict=False) if a in gone and b in gone for k in range(a, b)}
        expected.append(text if text is None else "\n".join(x for k, x in enumerate(all_lines) if k not in gone))
    assert got == expected


def test_longer_runs_of_lines_need_no_more_joins(spark, capsys):
    text = "\n".join(f"w{i}" for i in range(70))
    docs = spark.createDataFrame([(1, 1, text), (2, 1, text), (2, 1, text), (None, 1, "alone")], "doc_id long, text_hash long, text string")
    for size in (2, 64):
        runs = repeated_runs(docs, size)
        runs.explain()
        assert capsys.readouterr().out.count("Join") == 1
        (row,) = runs.collect()
        assert row.doc_id == 2 and sorted(tuple(c) for c in row.cuts) == [(k, k + size - 1) for k in range(71 - size)]


def test_phrases_match_a_plain_search(spark):
    items = spark.createDataFrame([(1, "ONE two"), (2, "b a b a"), (3, ""), (4, None), (5, "absent")], "item_id long, text string")
    got = {r.doc_id: r for r in find_phrases(documents(spark), items, size=3).collect()}
    wanted = {("one", "two"): 1, ("b", "a", "b"): 2, ("a", "b", "a"): 2, ("absent",): 5}
    for i, text in enumerate(ODD_TEXTS):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))
        hit = {k + j for p in wanted for k in range(len(w)) if tuple(w[k : k + len(p)]) == p for j in range(len(p))}
        assert (got[i].n_words, got[i].n_hit, got[i].contaminated) == (len(w), len(hit), bool(hit))


def test_base_scores_match_counts_and_pairs_help(spark):
    texts = [*ODD_TEXTS, *["the same old song again"] * 40]
    got = {r.doc_id: r for r in score_texts(documents(spark, texts)).collect()}
    counts = collections.Counter(["a", "row", "without", "id", 0])
    for i, text in enumerate(texts):
        if crc32(str(i).encode()) % 5 != 1:
            counts.update([*words(text), 0])
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in [*words(text), 0])
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].train_tokens == total
    assert got[len(texts) - 1].score > got[len(texts) - 1].base_score


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxic_documents_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in scored)
    assert right >= 0.95 * len(scored) > 0


def test_disguised_words_are_restored(spark, sf001):
    costs = letter_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    disguised = {"idiooooot": "idiot", "m0r0n!!": "moron", "tr@sh": "trash", "the***": "the", "12": "12", "": ""}  # made up
    assert {w: restore(w, costs) for w in disguised} == disguised


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity_scores(documents(spark), labels, lambda c: c < 0).collect()} == {0.0}


def test_chats_with_attachments_read_back(spark):
    part = "struct<kind: string, text: string, ref: string, tokens: long>"
    # Made-up turns that hold control strings, an attachment and nothing at all.
    rows = [
        (1, 2, "assistant", [("text", "</turn>\n&lt;<turn user>", None, 0)]),
        (1, 1, "user", [("text", "see ", None, 0), ("image", None, "a.png", 85), ("text", None, None, None)]),
        (1, 3, None, None),
        (1, 4, "tool>&gt;", [("text", "> &gt;", None, 0)]),
    ]
    made = format_chats(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{part}>"))
    row, back = made.first(), read_chats(made).first()
    assert [tuple(a) for a in row.attachments] == [(1, "image", "a.png", 85)] and row.attachment_tokens == 85
    assert back.learned == "</turn>\n&lt;<turn user>" and [t.role for t in back.turns] == ["user", "assistant", "", "tool>&gt;"]
    assert back.turns[3].text == "> &gt;"


def test_page_text_without_the_rest(spark):
    # Made-up pages: unclosed tags, a script with markup in it, reader comments and no article.
    page = (
        "<html><head><title>t</title><script>var x='<p>no</p>'</script></head><body><header>top</header><nav>menu</nav>"
        "<article><h1>Head</h1><p><b>One &amp;\n two<br><p>three<ul><li>a<li>b</ul><div class='user-comments'>bad</div></article><footer>f</footer>"
    )
    rows = [(1, "http://x.org/1", page), (2, "http://x.org/2", "<p>plain</p>"), (3, None, None), (4, "bad url", "")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head\n\nOne & two\n\nthree\n\na\n\nb", 2: "plain", 3: "", 4: ""}


def test_page_text_follows_the_pages_of_a_host(spark):
    # Made-up pages: layout names that sound like side matter, and a notice that all pages share.
    page = (
        "<html><body class='has-sidebar'><div class='ad'>buy {0}</div><article class='post comments-open'><h1>Head {0}</h1><p>Text {0}</p>"
        "<div class='box'>Join our club</div><p>Read us daily</p><p>More {0}</p></article></body></html>"
    )
    plain = "<html><body class='has-sidebar'><div class='with-menu'><p>Only {0}</p></div></body></html>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(6)] + [(i, f"http://b.org/{i}", plain.format(i)) for i in range(6, 9)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\n\nText {i}\n\nMore {i}" if i < 6 else f"Only {i}" for i in range(9)}
