"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from barwise.llm.decontaminate import contaminated_documents
from barwise.llm.language import identify_language, language_samples
from barwise.llm.line_dedup import documents_with_own_lines, without_repeated_lines
from barwise.llm.main_text import LABELLED, extract_main_text, grow_tree, main_text
from barwise.llm.ngram_join import one_of_each_group, similar_documents
from barwise.llm.packing import packed_documents, packing_plan
from barwise.llm.quality_model import classify_quality
from barwise.llm.quality_rules import ablation, accepted, passes, rule_ledger
from barwise.llm.storage import new_folder
from barwise.llm.token_counts import count_tokens, lines_of
from barwise.llm.warc import archived_pages, index_archives, page_records, read_archives, write_archives

DOCS = "doc_id bigint, text string, n_words string, component_id string"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and repeated texts and ids, columns named like results."""
    base = sentence(1, 60)
    near = base.replace(base.split()[30], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, sentence(2, 80)), (5, None), (6, ""), (7, " \n\t"), (8, "one"), (8, "one"), (9, "two words"), (None, sentence(3, 40)), (4, sentence(4, 30))]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def test_links_and_groups(docs, spark):
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 80).collect()), key=str)
    assert [c for i, _, c in found if i in (1, 2, 3)] == [1, 1, 1]
    assert all(c == i for i, _, c in found if i not in (0, 1, 2, 3))
    assert {n for i, n, _ in found if i in (5, 6, 7)} == {0} and {n for i, n, _ in found if i in (8, 9)} == {1}
    kept = one_of_each_group(docs, 3, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 4, 5, 6, 7, 8, 9]
    assert similar_documents(docs.where("false")).count() == 0


def test_links_of_long_texts_equal_brute_force(spark):
    texts = {}
    for group in range(4):
        words = sentence(100 + group, 2500).split()
        for copy, changed in enumerate((0, 5, 40, 60, 400)):
            at = set(random.Random(10 * group + copy).sample(range(len(words)), changed))
            texts[10 * group + copy] = " ".join(f"new{copy}" if i in at else w for i, w in enumerate(words))
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, w in ((i, t.split()) for i, t in texts.items())}
    want = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    found = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in found.collect()} == want
    assert len(set(want.values())) > 4


def test_rules_and_policies(docs):
    ledger = rule_ledger(docs)
    judged = {(r.doc_id, r.n_words): r.ok for r in ledger.select("doc_id", "n_words", passes("v2").alias("ok")).collect()}
    assert judged[(1, 60)] and judged[(4, 30)] and not judged[(5, 0)] and not judged[(9, 2)]
    assert accepted(docs, "v2").columns == docs.columns and accepted(docs, "v2").count() == 6
    assert {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, "v2").collect()}["few_words"][0] == 6


def test_lines_keep_the_earliest(spark):
    line = "the quick brown fox jumps over the lazy dog and runs far away"
    rows = [(2, f"{line}\nshort"), (1, line.replace("fox", "cat")), (3, f"{line} once\nown line that nobody else in this table has written"), (4, None), (5, ""), (1, line.replace("fox", "cat"))]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: rows[1][1], 2: "short", 3: "own line that nobody else in this table has written", 4: None, 5: ""}


def test_lines_with_other_words_in_other_places_stay(spark):
    lines = [
        "Winners were the Leopards, the Elephants, the Hummingbirds",
        "Winners were the Elephants, the Leopards, the Hummingbirds",
        "Winners were the Leopards, the Elephants, the Hummingbirds and others",
        "Winners were the Leopards, the Elephants, the brave Hummingbirds",
        "the Winners were Leopards, the Elephants, the Hummingbirds",
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(lines)], "doc_id bigint, text string, numbers string")
    assert {r.doc_id: r.text for r in without_repeated_lines(df).collect()} == {i: "" if i == 3 else t for i, t in enumerate(lines)}


def test_short_lines_go_when_repeated(spark):
    rows = [(1, "Released under the MIT License.\n}\n\n1.\nHome"), (2, "own words\nReleased under the MIT License.\n}\n\n1.\nHome")]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: rows[0][1], 2: "own words\n}\n\n1."}


def test_one_changed_word_in_lines_of_any_length(spark):
    draw = random.Random(8)
    texts = []
    for n in (5, 6, 7, 8, 9, 10, 15, 16, 17, 18, 33, 64):
        words = ["".join(draw.choices("abcdefghij", k=8)) for _ in range(n)]
        at = draw.randrange(n)
        texts += [words, words[:at] + ["other"] + words[at + 1 :], words[:at] + words[at + 1 :]]
        if n > 9:
            texts.append(words[:at] + ["https://example.org/a/long/address/" + "x" * 4] + words[at + 1 :])
    texts = [t for t in map(" ".join, texts) if len(t) >= 40]
    same = lambda a, b: bool({*cuts(a)} & {*cuts(b)})
    cuts = lambda t: [t, *(" ".join(w[:i] + w[i + 1 :]) for w in [t.split()] for i in range(len(w)))]
    want = {i: "" if any(same(t, u) for u in texts[:i]) else t for i, t in enumerate(texts)}
    # Lines of one long word each, as in scripts without spaces, have nothing in common.
    want |= {100 + i: "".join(draw.choices("abcdefghij", k=50)) for i in range(3)}
    rows = [*enumerate(texts), *((i, t) for i, t in want.items() if i >= 100)]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_documents_of_own_short_lines_stay(spark):
    shared = "this text may be copied by everyone under the same terms"
    rows = [(1, shared), (2, f"roses are red\nviolets are blue\n{shared}"), (3, f"{shared}\n}}\n")]
    kept = documents_with_own_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: shared, 2: "roses are red\nviolets are blue"}


def test_benchmark_items_with_exchanged_values(spark):
    item = "a train with Anna leaves the old station at 10 and travels 30 km until Anna meets a friend there"
    rows = [(1, "before that we saw " + item), (2, item.replace("Anna", "Berta").replace("30", "45")), (3, item.replace("with Anna", "with Clara")), (4, sentence(5, 50)), (5, None), (6, "")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7), (3, 7)]


def test_short_and_arithmetic_benchmark_items(spark):
    items = {1: "Compute 12 + 7 * 3 - 4 + 9 / 2 - 6 + 8", 2: "What is the capital of France?", 3: "Name all rivers that flow through both of these towns"}
    rows = [(10 * i + k, f"{sentence(20 + k, k)} {text} {sentence(30, 20)}") for i, text in items.items() for k in range(1, 5)]
    rows += [(90, items[1].replace("7", "5").replace("9", "1")), (91, items[2].replace("France", "Spain"))]
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10 * i + k, i) for i in items for k in range(1, 5)]


def test_benchmark_items_with_words_put_in_or_left_out(spark):
    words = sentence(40, 30).split()
    named = "a train with Anna leaves the old station at noon and later in the evening Anna meets a very good friend there"
    rows = [(1, " ".join(words[:15] + ["new"] + words[15:])), (2, " ".join(words[:14] + words[15:])), (4, " ".join(words[:10] + sentence(41, 30).split()))]
    bench = spark.createDataFrame([(7, " ".join(words)), (8, named)], "item_id bigint, text string")
    found = contaminated_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), bench, 0.8)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]
    renamed = spark.createDataFrame([(3, named.replace("Anna", "Mary Ann"))], "doc_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(renamed, bench).collect()] == [(3, 8)]


def test_packing_is_whole_and_gapless(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packed_documents(docs, path, 64).collect()
    plain = Tokenizer.from_file(path)
    ids = [[*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()]
    want = sorted(zlib.crc32(np.array(x[i : i + 64], "<u4").tobytes()) for x in ids for i in range(0, len(x), 64))
    assert sorted(r.ids_crc32 for r in rows) == want
    taken = sorted((r.sequence_id, r.offset + k) for r in rows for k in range(r.length))
    assert len(set(taken)) == len(taken) and all(k < 64 for _, k in taken)
    assert all(k == 0 or (s, k - 1) in set(taken) for s, k in taken)


def test_plan_places_every_piece():
    draw = random.Random(3)
    histogram = {n: draw.randint(1, 9) for n in draw.sample(range(1, 101), 40)}
    used: dict[int, int] = {}
    for uses, times in packing_plan(histogram, 100):
        assert sum(k * n for k, n in uses.items()) <= 100
        for k, n in uses.items():
            used[k] = used.get(k, 0) + n * times
    assert used == histogram


def test_archives_give_back_every_payload(spark):
    inner = "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u", inner), (2, None, None), (3, "a\r\nb", "é" * 600), (4, "c", "é" * 600), (5, "d", "end\r\n\r\n")]
    records = page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert {(r.page_id, r.refers_to) for r in records.where("record_type = 'revisit'").collect()} == {(3, 4)}
    path = new_folder(spark, "test")
    write_archives(records, path)
    assert sorted(r.payload for r in read_archives(spark, path).collect()) == sorted(["", *(h or "" for i, _, h in pages if i != 3)])


def test_archive_index_describes_every_page(spark):
    version = "WARC/1.1\r\n"
    texts = [f"{version}Content-Length: -37\r\n\r\n", f"{version}Content-Length: 3\r\n\r\nabc\r\n\r\n{version}", f"x{version}Content-Length: 99999\r\n\r\n", "", None, "é" * 700, "é" * 700, "b" * 1000, "short", "short"]
    pages = [(i, "u", t) for i, t in enumerate(texts)]
    path = new_folder(spark, "test")
    write_archives(page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)), path)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(index_archives(spark, path)).collect()}
    data = [(t or "").encode() for t in texts]
    assert found == {i: (len(d), hashlib.sha1(d).hexdigest(), *(("revisit", 6) if i == 5 else ("response", None))) for i, d in enumerate(data)}


def test_main_text_leaves_the_frame_out(spark):
    html = "<nav><a href=x>Menu</a></nav><div class='ad'>Buy it now</div><article><h1>A &amp; B</h1><script>var t='</p>'</script><p>Some  text\n here.<p>The end.</article><div id=comments><p>I was first</div><footer>Imprint</footer>"
    rows = extract_main_text(spark.createDataFrame([(1, "u", html), (2, None, None)], "page_id bigint, url string, html string")).orderBy("page_id").collect()
    assert rows[0].text == "A & B\n\nSome text here.\n\nThe end." and (rows[1].text, rows[1].n_chars) == ("", 0)


def test_class_names_of_the_whole_page_hide_nothing():
    tree = grow_tree(np.array(LABELLED, float)[:, :-1], np.array(LABELLED, float)[:, -1])
    text = sentence(6, 60)
    page = f"<body class='has-sidebar nav'><div class='with-sidebar'><article class='post comments-open comments'><p>{text}</article></div><div class='box sidebar'><p>{text}</div>"
    assert main_text(page, tree) == text


def test_main_text_on_pages_with_misleading_containers():
    tree = grow_tree(np.array(LABELLED, float)[:, :-1], np.array(LABELLED, float)[:, -1])
    first, second, other = sentence(11, 60), sentence(12, 45), sentence(13, 200)
    article = f"<h1>The title</h1><p>{first}</p><p>{second}</p>"
    text = f"The title\n\n{first}\n\n{second}"
    menu = "<ul><li><a href=a>Start</a></li><li><a href=b>Shop</a></li><li><a href=c>Help</a></li></ul>"
    pages = {
        "one form around the page": f"<form><nav>{menu}</nav><article>{article}</article><footer>Imprint</footer></form>",
        "a form and no article element": f"<body><form><div id=nav>{menu}</div><div>{article}</div><div class=footer>{menu}</div></form>",
        "an article inside a banner": f"<div class=banner><main>{article}</main></div>",
        "no semantic tags": f"<div>{menu}</div><div>{article}</div><div>{menu}</div>",
        "compound class names": f"<div class=sidebar-left><p>{other}</div><article>{article}</article><div class=cookie-bar>{second}</div>",
        "wrapper named after what it has": f"<div class=has-sidebar><div>{article}</div></div>",
        "comments longer than the article": f"<form><div>{article}</div><div class=comment-list><h1>Replies</h1><article>{other}</article></div></form>",
        "a menu inside the article": f"<article>{article}{menu}</article>",
    }
    assert {name: main_text(html, tree) for name, html in pages.items()} == dict.fromkeys(pages, text)
    linked = f"<article><p>{first}</p><h2><a href=x>A heading that is a link</a></h2><p>{second}</p></article>"
    assert main_text(linked, tree) == f"{first}\n\nA heading that is a link\n\n{second}"
    assert main_text(f"<div class=advert><p>{first}</div>", tree) == ""
    assert main_text("<div>" * 50_000 + f"<p>{first}" + "</div>" * 50_000, tree) == first


def test_missing_end_tags_cut_nothing_off():
    tree = grow_tree(np.array(LABELLED, float)[:, :-1], np.array(LABELLED, float)[:, -1])
    text = sentence(7, 60)
    for start in ("<head><title>Name</title><body>", "<head><meta charset=utf-8><style>p {}</style>", "<iframe src=x>", "<button>", "<svg><svg></svg>hidden</svg>", "<select>"):
        assert main_text(f"{start}<article><p>{text}</article><button>Send</button>", tree) == text


def test_models_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    train, test = docs.where("doc_id % 4 > 0"), docs.where("doc_id % 4 = 0")
    found = identify_language(test, language_samples(train)).join(test.where("lang is not null"), "doc_id")
    assert found.selectExpr("avg(double(lang = lang_pred))").first()[0] > 0.97
    judged = classify_quality(docs, labels.where("doc_id % 4 > 0")).where("doc_id % 4 = 0").join(labels, "doc_id")
    assert judged.selectExpr("avg(double(quality = predicted))").first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id bigint, text string")
    assert {r.lang_pred for r in identify_language(odd, {"en": b"the"}).collect()} == {"und"}


def test_every_labelled_text_can_be_learned(spark):
    rows = [(1, "der Hund und die Katze", "de"), (2, "12 !?", "xx"), (3, None, "yy"), (4, "the cat and the dog and the cat and the dog and the cat", None), (5, "", "zz")]
    rows += [(i, "the dog and the cat " * 500, "en") for i in range(6, 12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    samples = language_samples(docs, sample_chars=15_000)
    assert {lang: len(s) for lang, s in samples.items()} == {"de": 22, "en": 2 * 9_999 + 1}
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, samples).collect()}
    assert found == {1: "de", 2: "und", 3: "und", 4: "en", 5: "und"} | dict.fromkeys(range(6, 12), "en")


def test_section_tokens_sum_to_those_of_the_text(docs):
    import tiktoken

    from barwise.llm.token_counts import PATTERN

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = count_tokens(docs, lines_of("text"), path).collect()
    import base64

    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert sum(r.n_tokens for r in rows) == sum(len(plain.encode_ordinary(r.text or "")) for r in docs.collect())
