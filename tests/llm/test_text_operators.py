"""The text operators against plain versions of what they compute, on small made-up rows that
include nulls, empty texts, ties, repeated rows and extra columns."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from locusforge.llm import (bpe, decontamination, jaccard, language, pii, quality, repeats, topk, toxicity,
                            url_filter)

DOCS = "doc_id long, text string, score double, key string, node long"


def made_up(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words)]


def docs_of(spark, texts):
    """Documents with ids from 1, and further columns whose names operators use themselves."""
    return spark.createDataFrame([(i + 1, t, 0.0, "x", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    base = made_up(1, 80)
    edited = base.copy()
    edited[40] = "changed"
    far = base[:40] + made_up(2, 40)
    return [" ".join(base), " ".join(edited), " ".join(base).upper(), " ".join(far), None, "", "   ", "two words",
            "Two\twords", "one", " ".join(made_up(3, 20_000)), "é ß 中文 🙂 " * 30]


@pytest.mark.parametrize("block", [2, 256])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", block)
    texts = odd_texts + [odd_texts[10] + " tail"] + [" ".join(made_up(9, 60)[:k]) for k in range(45, 60)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = jaccard.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i + 1: (len(s), group[i] + 1) for i, s in enumerate(sets)}
    assert jaccard.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_skipped_lists_lose_no_member():
    rng = random.Random(4)
    for _ in range(200):
        lists = [sorted(rng.sample(range(12), rng.randint(0, 12))) for _ in range(rng.randint(1, 20))]
        least = rng.randint(1, len(lists))
        counts = Counter(m for members in lists for m in members)
        assert jaccard.occurring(lists, least) == {m: n for m, n in counts.items() if n >= least}


def test_repeated_strings_equal_a_count_of_all_windows(spark, odd_texts):
    shared = " ".join(made_up(5, 70))
    texts = [*odd_texts, "left " + shared + " right", shared[3:250], "x" * 900, shared[:199], shared * 2]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    expected = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
        expected[k + 1] = (len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g))
    rows = repeats.remove_repeats(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(spark, odd_texts):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(6)
    texts = odd_texts + ["".join(rng.choice("ab  \n\t'st é中0²!<|endoftext|>") for _ in range(40)) for _ in range(300)]
    texts += ["a<|endoftext|> b", "<|endoftext|>", "aaaa" * 500, "it's  \n\n we'll "]
    definition = bpe.load_codec()
    encoded = bpe.encode(docs_of(spark, texts), definition).persist()
    for r in encoded.collect():
        assert r.ids == theirs.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids
    assert {r.doc_id: r.text for r in bpe.decode(encoded, definition).collect()} == {
        i + 1: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("block,chunk", [(4, 16_384), (256, 20)])
def test_top_k_equals_scoring_every_vector(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "CHUNK", chunk)
    rng = np.random.default_rng(8)
    vectors = {i: rng.integers(-3, 4, 6) / 256 for i in range(90)}  # few values, so many ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [
        (100, None), (150, [1.0, None]), (200, [float("nan")] * 6), (250, [float("inf")] * 6), (5, vectors[5].tolist())]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=5, every=10)
    expected = set()
    for q in range(0, 90, 10):
        scores = sorted((-int(np.floor(256 * vectors[q]) @ np.floor(256 * v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_benchmark_copies_are_found_and_other_texts_left_alone(spark, odd_texts):
    item, other = made_up(11, 40), made_up(12, 30)
    edited = item.copy()
    edited[7], edited[20] = "changed", "words"
    del edited[30]
    texts = [*odd_texts, " ".join(made_up(13, 50) + item), " ".join(edited), " ".join(item[:6]), " ".join(other).upper()]
    benchmark = spark.createDataFrame([(3, " ".join(item)), (4, " ".join(item)), (5, " ".join(other)), (6, None), (7, "")],
                                      "item_id long, text string")
    rows = decontamination.contaminated(docs_of(spark, texts), benchmark).collect()
    n = len(odd_texts)
    assert {(r.doc_id, r.item_id) for r in rows} == {(n + 1, 3), (n + 2, 3), (n + 4, 5)}
    assert {r.doc_id: r.score for r in rows}[n + 1] == 1.0


def test_an_edited_copy_is_found_beside_fuller_copies(spark):
    item = made_up(18, 38)
    edited = [f"changed{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    texts = [" ".join(item), *(" ".join(edited + made_up(19 + i, 5)) for i in range(3))]
    rows = decontamination.contaminated(docs_of(spark, texts), benchmark).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4}


def test_alignment_equals_the_textbook_table():
    rng = random.Random(14)
    for _ in range(50):
        a, b = ([rng.randint(1, 4) for _ in range(rng.randint(1, 9))] for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if x == y else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert decontamination.alignment_scores([np.array(a)], [np.array(b)])[0] == h.max()


def test_personal_data_keeps_the_format_rules_and_adds_looser_forms(spark):
    # All names, numbers and addresses are made up for the test.
    people = [f"reach us: user{i}@mail{i % 9}.example.com or +1 (2{i % 10}7) 555-01{i % 90 + 10} from 10.0.{i % 250}.7 today"
              for i in range(300)]
    model = pii.fit(docs_of(spark, people))
    texts = ["a@b.c%d@e.f", "1.2.3.4.5 and 999.1.1.1", "4539 1488 0343 6467", "write joe [at] example [dot] com", None, "",
             "nothing here, 12 apples"]
    rows = {r.doc_id: r for r in pii.find(docs_of(spark, texts), model).collect()}
    assert rows[1].spans == "email:0:5,email:5:11" and rows[2].spans == "ip:0:7" and rows[3].spans.startswith("card:0:19")
    assert rows[4].n_email == 0 and "email:" in rows[4].spans
    assert rows[5].spans == rows[6].spans == rows[7].spans == ""
    redacted = {r.doc_id: r.text for r in pii.redact(docs_of(spark, texts), model).collect()}
    assert redacted[2] == "[ip].5 and 999.1.1.1" and redacted[5] is None


def test_personal_data_beside_other_numbers_is_found(spark):
    # All numbers and addresses are made up for the test.
    people = [f"reach us: +1 (2{i % 10}7) 555-01{i % 90 + 10} from 10.0.{i % 250}.7 today" for i in range(300)]
    texts = {"+49 170 1234567 2024-05-01": ["phone:0:15"], "030 1234567 030 7654321": ["phone:0:11", "phone:12:23"],
             "host 10[.]0[.]3[.]7 is up": ["ip:5:19"], "2024-05-01 2024-06-01 12.50 13.75": [""]}
    found = pii.find(docs_of(spark, list(texts)), pii.fit(docs_of(spark, people))).collect()
    assert [r.spans.split(",") for r in sorted(found)] == list(texts.values())
    long_run = " ".join(str(1000 + i) for i in range(5000))
    assert len(pii.candidates(long_run)) < 10 * 5000


def test_languages_are_told_apart_and_letterless_texts_are_undetermined(spark):
    # Two made-up languages with letters of their own.
    rng = random.Random(15)
    word = {"aa": lambda: "".join(rng.choice("abcde") for _ in range(4)), "oo": lambda: "".join(rng.choice("oprst") for _ in range(4))}
    rows = [(" ".join(word[lang]() for _ in range(20)), lang) for lang in word for _ in range(40)]
    model = language.fit(spark.createDataFrame([*rows, ("abcd", None), (None, "aa")], "text string, lang string"))
    found = language.identify(docs_of(spark, ["abba deed cabbage", "port stop oprstop", None, "", "123 !?"]), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["aa", "oo", "und", "und", "und"]
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(docs_of(spark, ["abc"]), nothing).first().lang_pred == "und"


def test_unseen_words_go_by_their_letters_in_a_large_vocabulary(spark):
    # Two made-up languages with letters of their own and some 300,000 words each.
    rng = random.Random(21)
    letters = {"aa": "abcde", "oo": "oprst"}
    word = lambda lang, size: "".join(rng.choices(letters[lang], k=size))
    rows = [(" ".join(word(lang, 9) for _ in range(3000)), lang) for lang in letters for _ in range(100)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    langs = ["aa", "oo"] * 50
    found = language.identify(docs_of(spark, [word(lang, 10) for lang in langs]), model).collect()
    assert [r.lang_pred for r in sorted(found)] == langs


def test_classifiers_reach_high_accuracy_on_texts_kept_out(spark):
    # Made-up labels: bad texts are full of signs, toxic ones hold one of two words.
    rng = random.Random(16)
    texts, labels, vocabulary = [], [], made_up(17, 200)
    for i in range(1600):
        words = rng.choices(vocabulary, k=40)
        label = i % 2
        texts.append((i, " ".join(words if label else [w + rng.choice(["$$$", "!!"]) for w in words]),
                      " ".join(words[:20] + [rng.choice(["scoundrel", "nitwit"])] * label + words[20:])))
        labels.append(label)
    table = spark.createDataFrame([(*t, y) for t, y in zip(texts, labels)], "doc_id long, text string, other string, label int")
    train, test = table.where("doc_id < 1300"), table.where("doc_id >= 1300")
    model = quality.fit(table, train)
    scored = quality.score(test, model).collect()
    assert np.mean([(r.quality_score >= 0.3) == r.label for r in scored]) > 0.95
    second = toxicity.fit(train.selectExpr("doc_id", "other as text"), train)
    scores = {r.doc_id: r.score for r in toxicity.score(test.selectExpr("doc_id", "other as text"), second).collect()}
    assert np.mean([(s >= 0.3) == labels[i] for i, s in scores.items()]) > 0.9
    odd = docs_of(spark, [None, "", "you scoundrell", "nittwit"])
    assert all(0 <= r.quality_score <= 1 for r in quality.score(odd, model).collect())
    found = [r.score for r in sorted(toxicity.score(odd, second).collect())]
    assert all(0 <= s <= 1 for s in found) and min(found[2:]) >= 0.3


def test_urls_follow_the_longest_rule_and_every_url_gets_a_verdict(spark):
    urls = ["https://WWW.Example.org/es/1?x=1", "http://example.org/en/12", "http://a.example.org/en/2", "https://x.com/fr/3#top",
            "https://x.com/de/", "https://xcom/de/", "https://b.net/en/5", None, "no scheme/com/fr/", "a://b://c.com/de/1", "http://x.org?/es/"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [rows[i].rule for i in range(len(urls))] == [
        "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None, None, None]
    assert (rows[0].host, rows[0].path) == ("www.example.org", "/es/1") and (rows[7].host, rows[8].path) == ("", "")
    assert (rows[10].host, rows[10].path) == ("x.org", "")
    assert all(r.verdict in ("allow", "block") for r in rows.values())


def test_documents_without_an_id_of_their_own_are_kept_unless_they_are_copies(spark, tmp_path):
    a, b, c, d, item = (" ".join(made_up(30 + i, 40)) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, a), (9, None), (None, item), (7, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert Counter(map(tuple, single.collect())) == Counter([(None, b), (7, c), (7, d), (8, a), (9, None), (7, item)])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(rows[:7])
