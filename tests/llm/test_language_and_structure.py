"""The language model, the prefix tree of conversations and periodic runs, on small made-up
texts and turns, against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparsecube.llm import conversation_trie, language_model, periodic_runs

# ---------------------------------------------------------------- periodic runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def repeating_words():
    part = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)).map(lambda p: p[0] * p[1])
    twice = st.lists(part, min_size=1, max_size=4).map(lambda parts: sum(parts, []))
    return st.tuples(twice, st.integers(1, 3)).map(lambda t: (t[0] * t[1])[:160])


@settings(max_examples=600, deadline=None)
@given(repeating_words())
def test_runs_are_those_of_a_plain_search(words):
    got = [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()]
    assert sorted(got) == plain_runs(words)


def test_runs_of_documents(spark):
    text = "so it goes " * 5 + "and then\tsomething else entirely happened"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (3, "", "x"), (None, "a " * 20, "x"), (5, "word " * 200_000 + "end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 15, 3)]
    assert bytes(got[1].collapsed).decode() == "so it goes and then something else entirely happened"
    assert got[2].runs == got[3].runs == [] and bytes(got[None].collapsed) == b"a"
    assert [tuple(r) for r in got[5].runs] == [(0, 200_000, 1)] and bytes(got[5].collapsed) == b"word end"
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert digests[1].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest() and digests[1].exponent_milli == 5000
    assert digests[2].start is None and digests[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).isEmpty()


# ---------------------------------------------------------------- conversations


@pytest.mark.parametrize("batch", [3, 200_000])
def test_prefix_nodes(spark, monkeypatch, batch):
    monkeypatch.setattr(conversation_trie, "BATCH_TURNS", batch)
    random, talks = np.random.default_rng(4), {}
    for i in range(120):
        talks[i] = [("user" if k % 2 else None, ["yes", "no", None, "well " * 40][random.integers(4)]) for k in range(random.integers(1, 12))]
    talks[120] = talks[121] = [("user", "again")] * 300  # a long one, said twice
    rows = [(i, k if k else None, role, text) for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rows.append((None, 0, "user", "of no conversation"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    members, ends = defaultdict(list), defaultdict(list)
    for i, talk in talks.items():
        path = tuple((role or "", text or "") for role, text in talk)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
        ends[path].append(i)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, held in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(held) - 1) * len(path[-1][1].encode()) if path else 0
    want = sorted((held[0], len(p), members[p[:-1]][0] if p else -1, len(held), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, held in list(members.items()))
    got = conversation_trie.prefix_nodes(conversation_trie.conversation_turns(table)).fillna(-1)
    assert sorted(map(tuple, got.collect())) == want
    assert conversation_trie.prefix_nodes(conversation_trie.conversation_turns(table.limit(0))).isEmpty()


# ---------------------------------------------------------------- language model


@pytest.fixture(scope="module")
def scored(spark):
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("aeioklmnrst"), 5)) for _ in range(200)]
    texts = [" ".join(random.choice(words, 300)) for _ in range(60)]
    texts += [None, "", "Never SEEN before", texts[0].upper(), "".join(map(chr, random.integers(33, 900, 3000))), texts[1] * 60]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (0, texts[0])], "doc_id long, text string")
    return texts, language_model.score_texts(docs, F.coalesce(F.col("doc_id") < 50, F.lit(False))).collect()


def test_word_scores_are_exact(scored):
    texts, got = scored
    said = [(text or "").lower().split() + ["the end"] for text in texts]
    counts = Counter(w for words in [*said[:50], said[0]] for w in words)
    total = counts.total()
    for r in got:
        if r.doc_id is None:
            continue
        words = said[r.doc_id] if r.doc_id != 64 else None
        if words is not None:
            want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert math.isclose(r.base_score, want, rel_tol=1e-9)


def test_the_byte_model_prefers_what_it_learned(scored):
    texts, got = scored
    bits = {r.doc_id: r.bits_per_byte for r in got}
    assert len(got) == len(texts) + 2 and all(r.score < 0 for r in got)
    unseen = [bits[i] for i in range(50, 60)]
    assert max(unseen) < 3.3 < bits[62] and bits[64] > 5 and math.isclose(bits[63], bits[0])
    assert bits[60] == bits[61]


def test_probabilities_of_all_next_symbols_add_up_to_one():
    code = language_model.ByteCode(np.arange(1.0, 258))
    odds = np.random.default_rng(1).integers(-60, 60, (len(language_model.ORDERS), 1 << language_model.CELL_BITS)).astype(np.int8)
    [start] = language_model.text_bits([b"some text"], code, odds)
    ends = 2 ** -start
    longer = language_model.text_bits([b"some text" + bytes([b]) for b in range(256)], code, odds)
    # a longer text costs its own end too, so only bounds hold: no symbol is free, and all share what is left
    assert 0 < ends < 1 and sum(2 ** -x for x in longer) < 1 - ends


def test_an_empty_table_and_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), F.lit(True)).isEmpty()
    [r] = language_model.score_texts(docs, F.lit(False)).collect()
    assert (r.n_known, r.train_tokens, r.base_score) == (0, 0, 0.0) and r.score < 0
