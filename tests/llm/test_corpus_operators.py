"""Each corpus operator against a plain version of itself on small made-up rows."""

import hashlib
import os
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from telemetry_engine.llm import (
    byte_bpe, decontamination, fingerprints, html_text, minhash, personal_data, quality, queries, suffix_dedup, token_counts,
    word_windows,
)
from telemetry_engine.llm.queries import tokenizer_file
from tests.llm.conftest import prose


def pairs(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def by_text(result, df):
    """Result rows beside the texts they belong to, ids being unique here but for one repeated row."""
    texts = dict(pairs(df))
    return [(r, texts[r.doc_id]) for r in result.collect()]


def test_earlier_strings_go(documents):
    rows = sorted(pairs(documents), key=lambda r: (r[0] is None, r[0] or 0))
    found = by_text(suffix_dedup.remove_earlier_strings(documents), documents)
    assert len(found) == len(rows)
    for r, text in found:
        data = text.encode()
        earlier = {t.encode()[i:i + 50] for d, t in rows if d is not None and (r.doc_id is None or d < r.doc_id)
                   for i in range(len(t.encode()) - 49)}
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if data[i:i + 50] in earlier:
                gone[i:i + 50] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_suffixes_sort_like_strings():
    rng = np.random.default_rng(3)
    data = bytes(rng.integers(97, 99, 400).tolist()) + b"a" * 120 + b"ab" * 60
    starts = np.arange(len(data) - 50)
    order, fresh = suffix_dedup.sort_suffixes(data, starts, 50)
    strings = [data[s:s + 50] for s in order]
    assert strings == sorted(strings) and sorted(order) == starts.tolist()
    assert fresh.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_sorting_takes_no_python_step_for_each_suffix():
    def calls(copies):
        # made-up near copies: equal for 32 bytes, then different
        data = b"".join(b"the same opening of thirty-two b" + b"%018d" % i for i in range(copies))
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            suffix_dedup.sort_suffixes(data, np.arange(copies) * 50, 50)
        finally:
            sys.setprofile(None)
        return len(seen)

    assert calls(2000) < 2 * calls(20)


def test_repeated_windows_go(documents):
    counts = Counter(tuple(w[i:i + 35]) for _, t in pairs(documents) for w in [t.encode().split()] for i in range(len(w) - 34))
    for r, text in by_text(word_windows.remove_repeated_windows(documents), documents):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 34):
            if counts[tuple(words[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())


def test_near_duplicates_match_all_pairs(spark, documents):
    near = [(100 + i, " ".join(w if j % 40 != i else f"edit{i}" for j, w in enumerate(prose(50, 160).split()))) for i in range(12)]
    docs = documents.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(near, "doc_id long, text string"))
    sets, group = {}, {}
    for i, t in sorted(pairs(docs)):
        words = t.encode().lower().split()
        sets[i], group[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set(), i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = minhash.near_duplicate_groups(docs, shingle_words=3, percent=85, bands=24).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    nodes = spark.range(63).withColumnRenamed("id", "set_id")
    found = {r.set_id: r.group for r in minhash.connected_groups(nodes, links).collect()}
    assert found == {i: 0 if i <= 60 else i for i in range(63)}


def test_tokens_match_the_libraries(documents):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r, text in by_text(token_counts.count_tokens(documents, path), documents):
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(f.read()), special_tokens={})
    for r, text in by_text(byte_bpe.encode_documents(documents, path, keep_ids=True), documents):
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert r.decoded == text


# Made-up addresses and numbers, for the test only.
PERSONAL = [
    (1, "1.2.3.4.5 a@b.c_d@e.f, +1 (234) 567-8900 x 4111 1111 1111 1111"), (2, None), (3, ""),
    (4, "999.1.1.1 1.1.1.1 x@y z@a..b é𝒳é q.w@e-r.t.y. +12 34"), (5, "1 " * 3000 + "a@a" + ".a" * 3000), (6, "x@y.z " * 500),
    (7, 'the token = "5d190bd7c06284de91015a36974748794293dd8a" is out'),
]


def test_pieces_are_built_like_the_tokenizer_builds_them():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    encoder, rng = byte_bpe.PieceEncoder(ranks), np.random.default_rng(5)
    whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    for size in rng.integers(1, 300, 1500).tolist():
        text = "".join(rng.choice(list("abcdeinrst  aaeé漢0\n"), size))
        assert np.frombuffer(encoder[text], "<u4").tolist() == whole.encode_ordinary(text)


def test_every_character_splits_like_the_tokenizer():
    every = "".join(f"a{chr(c)}1{chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    for part in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"):
        known = tiktoken.Encoding("known", pat_str=part, mergeable_ranks=single, special_tokens={})
        assert "".join(byte_bpe.splitter(part)(every)).encode() == bytes(known.encode_ordinary(every))


def test_personal_data_matches_plain_patterns(spark):
    docs = spark.createDataFrame(PERSONAL, "doc_id long, text string")
    weights = personal_data.learn_span_classifier(docs)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = re.sub(r"\D", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    for r, text in by_text(personal_data.find_personal_data(docs, weights), docs):
        expected = sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [tuple(s) for s in r.spans if s.kind in patterns] == expected
    masked = docs.select("doc_id", personal_data.mask_text(F.col("text"), weights).alias("text"))
    assert dict(pairs(masked))[7] == 'the token = "<secret>" is out'


def plain_phrases(print_):
    return [e for e in re.split("[.,;]", print_.split("/")[1]) if e]


def test_likeness_is_the_common_share_of_phrases(spark):
    a, b = prose(1, 100), prose(1, 100) + " changed"
    near = [(a, b), (a, a), (a, prose(8, 100)), ("", ""), (a + "\n" + a, a), ("", "x"), ("\n\n", "\n")]
    prints = [fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "b")]
    rows = spark.createDataFrame(near, "a string, b string").select(*prints).withColumn("alike", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    for (x, y), r in zip(near, rows):
        sides = [Counter(plain_phrases(p)) for p in (r.a, r.b)]
        weigh = lambda counts: sum(int(e[16:], 16) * n for e, n in counts.items())
        longer = max(map(weigh, sides))
        assert r.alike == pytest.approx(1 if x == y or not longer else weigh(sides[0] & sides[1]) / longer)
    assert 0.8 < rows[0].alike < 1 and rows[2].alike < 0.2


def test_edits_are_located(spark):
    text = "\n\n".join("\n".join(prose(s * 10 + p, 60) for p in range(3)) for s in range(4))
    at = text.index(prose(21, 60)) + 150
    rows = [(1, text, text[:at] + "CHANGED" + text[at + 7:]), (2, text, text), (3, text, text + "\n\nmore"), (4, text, ""),
            (5, "new\n\n" + text, text)]
    pairs_ = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "b")])
    found = fingerprints.edited_places(pairs_, "id", "a", "b").collect()
    one = [r for r in found if r.id == 1]
    assert {(r.section, r.paragraph) for r in one} == {(2, 1)}
    assert min(r.start for r in one) <= at and max(r.start + r.length for r in one) >= at + 7
    assert sum(r.length for r in one) < 250
    assert {r.id for r in found} == {1, 4, 5}
    assert sum(r.length for r in found if r.id == 4) == len(text.replace("\n", ""))
    assert [(r.section, r.start, r.length) for r in found if r.id == 5] == [(0, 0, 3)]


def test_leaks_are_found_edited_or_not(spark, documents):
    items = [(1, prose(200, 30)), (2, prose(201, 30)), (3, None), (4, "too short"), (5, prose(202, 30))]
    edited = " ".join(w for i, w in enumerate(prose(201, 30).split()) if i % 9)
    leaks = [(50, prose(60, 80) + " " + prose(200, 30).upper() + ". " + prose(61, 80)), (51, prose(62, 30) + " " + edited)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert prose(202, 30) in prose(10, 20_000)  # the long text comes round to the last item
    assert prose(1, 22) == prose(201, 30)[-len(prose(1, 22)):]  # documents 1, 2 and 12 begin with most of item 2
    assert {(r.doc_id, r.item_id) for r in found} == {(50, 1), (51, 2), (10, 5), (1, 2), (2, 2), (12, 2)}


def test_half_of_any_text_stays_alike(spark):
    han = "".join(chr(0x4E00 + i * i * 7 % 5000) for i in range(400))
    thai = "".join(chr(0x0E01 + i * i * 5 % 46) for i in range(400))
    texts = [han, thai, "the red cat " * 60, "x" * 500, "".join(chr(0x1F300 + i * i % 211) for i in range(400)), "a, " + "so near a shore, " * 40]
    rows = spark.createDataFrame([(i, t, prose(70, 200)) for i, t in enumerate(texts)], "id int, text string, other string")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("other", F.lit(1), half))
    alike = fingerprints.likeness(fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(edited))
    for r in rows.select("id", alike.alias("alike")).collect():
        assert 0.3 < r.alike < 0.6, r


def test_copy_with_every_fifth_word_replaced_is_found(spark):
    item = prose(210, 30)
    edited = " ".join(f"edit{i}" if i % 5 == 4 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, prose(63, 40) + " " + edited + " " + prose(64, 40)), (2, item), (3, prose(65, 90))], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 2) for r in found} == {(1, 7): 0.72, (2, 7): 1}


def test_common_openings_and_frequent_words_hide_no_edited_copy(spark):
    opening = "which of the following is "
    items = [(i, opening + prose(300 + i, 9 + i % 30)) for i in range(60)]
    texts = [opening + prose(900 + i, 40) for i in range(40)]
    for i, text in items[:30]:
        words = [f"edit{at}" if at % (4 + i % 5) == 3 else w for at, w in enumerate(text.split())]
        texts.append(prose(400 + i, 30) + " " + " ".join(words) + " " + prose(500 + i, 700 if i % 7 == 0 else 20))
    texts += ["which of " * 2000 + items[40][1], None, ""]
    found = decontamination.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    scores = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    plain = {}
    for doc, text in enumerate(texts):
        for item, wanted in items:
            there, words = decontamination._words(text or ""), decontamination._words(wanted)
            row, best = [0.0] * (len(there) + 1), 0.0
            if len(set(words) & set(there)) < len(set(words)) / 3:
                continue
            for word in words:
                fresh = [0.0]
                for at, other in enumerate(there):
                    fresh.append(max(0.0, row[at] + (1 if word == other else -0.5), row[at + 1] - 0.5, fresh[at] - 0.5))
                row, best = fresh, max(best, *fresh)
            if best >= 0.5 * len(words):
                plain[doc, item] = best / len(words)
    assert len(plain) >= 25 and scores.keys() == plain.keys()
    assert all(abs(scores[pair] - plain[pair]) < 1e-9 for pair in plain)


def test_seeds_that_many_items_share_are_left_out(spark):
    items = spark.createDataFrame([(i, [1, 2, 3] + [100 * i + j for j in range(9)], 14) for i in range(200)], "item long, seeds array<long>, n_words int")
    seeds = decontamination.item_seeds(items)
    chosen = decontamination.rare_seeds(seeds, spark.createDataFrame([(100, 5), (1, 70)], "seed long, found long"), 8)
    assert chosen.where("seed <= 3 and item > 0").count() == 0 and chosen.where("item > 0").count() == 199 * 9


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "Who wrote Faust?"), (2, "river"), (3, "世界上最高的山峰是哪一座"), (4, "ภูเขา"), (5, "..."), (6, "who wrote")]
    docs = [(1, "So: who wrote FAUST, then"), (2, "who wrote the Faust of a river"), (3, "请问世界上最高的山是哪一座吗"), (4, "ขึ้นภูเขาสูง"),
            (5, "rivers who"), (6, "Faust who wrote"), (7, "ภเข ...")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 6), (2, 2), (2, 6), (3, 3), (4, 4), (6, 6)}


def test_main_text_leaves_the_frame_out(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/x">Home</a></nav>'
        '<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>The cat  sat\non the mat and it was happy with '
        'the world.<p>Short.<div class="comments"><p>nice</p></div></article><footer>&copy; us</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>Hello")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: "A & B\nThe cat sat on the mat and it was happy with the world.\nShort.", 2: "", 3: "", 4: "Hello"}


@pytest.mark.parametrize("page", [
    '<main class="content has-sidebar"><p>The story.</p></main>',
    '<article class="post category-social" id="share"><p>The story.</p></article>',
    '<div class="search"><div class="related"><p>Others</p></div><main><p>The story.</p></main></div>',
    '<div class="no-sidebar"><p>The story.</p></div><div class="sidebar">Others</div><div class="wide social-links">Others</div>',
    '<article><p>The story.</p><div class="comments"><article class="comment">Nice</article></div></article>',
])
def test_names_of_elements_do_not_hide_the_article(page):
    assert html_text.main_text(page) == "The story."


ARTICLE_LINE = "The cat sat on the mat and it was happy with the world of the house."


@pytest.mark.parametrize("page,text", [
    ("<a href=/>首页</a><p>" + "这是一篇关于城市历史的文章，作者在书中写道。" * 4 + "</p><p>" + "他们在河边建造了新的房子和桥梁。" * 4 + "</p>",
     "这是一篇关于城市历史的文章，作者在书中写道。" * 4 + "\n" + "他们在河边建造了新的房子和桥梁。" * 4),
    ("<a href=/>ホーム</a><p>" + "町の歴史についての本を読みました。" * 5, "町の歴史についての本を読みました。" * 5),
    ("<a href=/>หน้าแรก</a><p>" + "เมืองนี้เป็นเมืองเก่าและมีแม่น้ำ" * 5, "เมืองนี้เป็นเมืองเก่าและมีแม่น้ำ" * 5),
    (f'<article><svg width="1"/><p>{ARTICLE_LINE}</p><svg><text>x</text></svg></article>', ARTICLE_LINE),
    (f"<article><p>{ARTICLE_LINE} <math><mi>a</mi><mo>=</mo><mi>b</mi></math></p></article>", ARTICLE_LINE + " a=b"),
    (f"<article><p>{ARTICLE_LINE}</p><p><a href=/x>The whole story</a></p><ul><li><a href=/y>More</a></li></ul></article>",
     ARTICLE_LINE + "\nThe whole story"),
    (f'<article><p>{ARTICLE_LINE}</p><p class="notice">Mind the gap.</p><p class="ad">Buy now</p></article>', ARTICLE_LINE + "\nMind the gap."),
])
def test_articles_keep_their_text(page, text):
    assert html_text.main_text(page) == text


def test_no_pages_give_no_texts(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_quality_without_anything_to_learn_from(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(documents.limit(0), quality.fit_quality(documents.limit(0), labels)).collect() == []
    model = quality.fit_quality(documents, labels)
    assert {r.score for r in quality.score_quality(documents, model).collect()} == {0.5}
    assert quality.keep_scored(documents, model, 0.7).count() == documents.count()


def test_moments_are_those_of_all_documents(spark, documents):
    few = quality.QualityModel(np.zeros(len(quality.FEATURES)), np.ones(len(quality.FEATURES)), np.zeros(len(quality.FEATURES) + 3),
                               np.ones((len(quality.FEATURES) + 1, 2)), 0.5)
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    x = few.expanded(np.array([quality.text_features(r.text) for r in docs.collect()]))
    assert np.allclose(quality._corpus_moments(docs.repartition(3), few), x.T @ x)


@pytest.mark.parametrize("operator", [
    suffix_dedup.remove_earlier_strings, word_windows.remove_repeated_windows, minhash.near_duplicate_groups,
    lambda d: token_counts.count_tokens(d, tokenizer_file("byte_bpe_50k.json")),
    lambda d: byte_bpe.encode_documents(d, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    lambda d: personal_data.find_personal_data(d, personal_data.learn_span_classifier(d)),
    lambda d: decontamination.find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.limit(0)).count() == 0
