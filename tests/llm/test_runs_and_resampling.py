"""Periodic runs and target resampling against plain versions on made-up rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from telemetry_engine.llm import periodic_runs, resampling
from tests.llm.conftest import prose


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                part = words[at:at + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_rows_match_plain_version():
    rng, total = random.Random(4), 0
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(6)):
            root = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 40))]
            if rng.random() < 0.4:  # nearly periodic roots inside larger periods
                root = (root[:2] * 20)[:len(root)] + [rng.randrange(3)]
            words += (root * rng.randrange(1, 9))[:rng.randrange(1, 160)]
        expected = plain_runs(words)
        assert periodic_runs.find_runs(np.array(words, np.int64)) == expected
        total += len(expected)
    assert total > 1000


def test_runs_collapse_in_documents(spark, documents):
    more = spark.createDataFrame([(20, "a b " * 9 + "tail"), (21, "x " * 5), (22, "x " * 6), (23, " ".join([prose(8, 37)] * 5) + " end")],
                                 "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(more)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = texts[r.doc_id].encode().split()
        # the made-up long text cycles through 16 words and 97 numbers
        expected = plain_runs(words) if len(words) < 2000 else [(0, len(words), 16 * 97)]
        assert [tuple(run) for run in r.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.strongest is None) == (not expected)
    by_id = {r.doc_id: r for r in rows}
    assert tuple(by_id[20].strongest) == (0, 18, 2) and by_id[20].collapsed == "a b tail"
    assert by_id[21].runs == [] and by_id[22].collapsed == "x"
    assert by_id[23].strongest.period == 37


def test_no_documents_have_no_runs(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, runs string")
    assert periodic_runs.collapse_runs(empty).collect() == []


def test_crc_of_every_word_run():
    words = resampling.split_words("Don't STOP,\x00 été 漢字 x1-Y2 " + "long" * 300)
    assert words == [w.encode() for w in ("don", "t", "stop", "été", "漢字", "x1", "y2", "long" * 300)]
    expected = [zlib.crc32(b" ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    assert resampling.run_crcs(words, 3).tolist() == expected


def plain_resample(rows, target):
    def features(text):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)]
        return len(words), [zlib.crc32(f) % 10000 for f in words + [b" ".join(p) for p in zip(words, words[1:])]]

    s, t = np.zeros(10000), np.zeros(10000)
    for _, text in rows:
        np.add.at(s, features(text)[1], 1)
    for text in target:
        np.add.at(t, features(text)[1], 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10000) / ((a + 1) * (t.sum() + 10000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for doc_id, text in rows:
        n, found = features(text)
        weight = math.floor(sum(gain[f] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))) if doc_id is not None else None
        out[doc_id] = [doc_id, len(found), weight, score, None]
        if n >= 20 and doc_id is not None:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        out[doc_id][4] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_resampling_matches_plain_version(spark, documents):
    more = spark.createDataFrame([(100 + i, prose(i % 40, 10 + i)) for i in range(120)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").distinct().union(more)
    target = spark.createDataFrame([(1, prose(3, 80)), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: tuple(r) for r in resampling.resample(docs, target).collect()}
    expected = plain_resample([tuple(r) for r in docs.collect()], [r.text for r in target.collect()])
    assert found == expected
    assert sum(r[4] is not None for r in found.values()) >= 25


def test_resampling_of_empty_tables(spark, documents):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, documents).collect() == []
    assert resampling.resample(documents, empty).count() == documents.count()
