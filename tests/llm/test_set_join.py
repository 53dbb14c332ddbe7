"""The exact similarity join against comparing all pairs, on made-up rows."""

import random

import pytest

from telemetry_engine.llm import set_join
from tests.llm.conftest import prose


def components(rows, percent=80):
    """Smallest id reachable from each id, over links between all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        if words:
            sets.setdefault(doc_id, set()).add(frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))))
    group = {doc_id: doc_id for doc_id, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and any(100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def edited(text, rng, count):
    words = text.split()
    for _ in range(count):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("group_tokens", [50_000, 300])
def test_join_finds_the_links_of_all_pairs(spark, documents, monkeypatch, group_tokens):
    monkeypatch.setattr(set_join, "GROUP_TOKENS", group_tokens)
    monkeypatch.setattr(set_join, "GROUP_QUERIES", 20)
    rng = random.Random(11)
    passage = prose(77, 50)
    rows = [(100 + i, edited(prose(50, 160), rng, rng.randrange(6))) for i in range(60)]  # one large group of near copies
    rows += [(200 + i, passage + " " + prose(300 + i, 12)) for i in range(40)]  # mostly a shared passage, yet not alike
    rows += [(300 + i, edited(prose(400 + i // 3, 40 + i), rng, i % 3)) for i in range(60)]
    rows += [(100, "a text under an id that is taken"), (2, prose(401, 43))]
    docs = documents.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = components([tuple(r) for r in docs.collect()])
    found = set_join.join_alike(docs.repartition(5)).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.component_id) for r in found} == set(expected.items())


def test_sizes_nulls_and_empty_tables(spark, documents):
    found = set_join.join_alike(documents).collect()
    assert len(found) == documents.count()
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in found:
        words = texts[r.doc_id].encode().lower().split()
        assert r.n_shingles == (len({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}) if words else 0)
    assert set_join.join_alike(documents.limit(0)).collect() == []


def test_texts_nobody_asks_for_are_left_out_before_the_join(spark):
    texts = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    ids = spark.range(-20_000, 20_000, 100).selectExpr("id AS set_id")
    likely = set_join._likely_texts(texts, ids.union(ids))
    found = {r.set_id: r.text for r in likely.collect()}
    assert {r.set_id for r in ids.collect()} <= set(found) and len(found) < 420
    assert all(text == f"text {k}" for k, text in found.items())
    assert "hashpartitioning(doc_id" not in likely._jdf.queryExecution().toString()
