"""The corpus operators on small made-up documents, against plain-Python versions.

All texts, names, numbers and addresses here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sparsecube.llm import (
    bpe,
    exact_dedup,
    host_rules,
    jobs,
    language,
    mixing,
    near_dedup,
    personal_data,
    quality_model,
    repeated_passages,
    url_rules,
)
from sparsecube.llm.components import components
from sparsecube.llm.frames import keep_documents

RANDOM = np.random.default_rng(0)
WORDS = ["".join(RANDOM.choice(list("abdeilmnorstu"), n)) for n in RANDOM.integers(2, 9, 3000)]
# Clashes with names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, ids int, "
          "`row` int, n_words string, digest string, host string")


def prose(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, n).tolist()


def odd_texts() -> list[str | None]:
    long = prose(1, 30_000)
    base = prose(2, 120)
    near = [*base[:60], "changed", *base[61:]]
    shared = prose(3, 45)
    return [
        None, "", " \t\n", "word", "a" * 3000, " ".join(long), " ".join(base), " ".join(base), " ".join(base).upper(),
        " ".join(near), " ".join(prose(4, 50) + shared), " ".join(shared + prose(5, 50)), "la la la " * 60,
        "line one here\n" * 9, "héllo wörld ñandú 日本 🙂 don't I'll", "x y z 12 + 34", " ".join(prose(6, 40)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, i, "x", 1, 2, "n", "d", "h") for i, t in enumerate(odd_texts())]
    rows += [rows[6], rows[16], (None, "no id here at all", None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_host_rules_counts(docs):
    for d, r in zip(docs.orderBy("doc_id", "text").collect(), host_rules.judge_documents(docs).orderBy("doc_id").collect(), strict=True):
        words = split(d.text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {x for x in runs if runs.count(x) > 1} if len(words) < 500 else set()
        covered = {i + k for i, x in enumerate(runs) if x in often for k in range(5)}
        lines = [x for x in (d.text or "").split("\n") if split(x)]
        assert (r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            d.doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(prose(7, 40))
    rows = [(i, "short", "bad") for i in range(40)] + [(50, good, "bad")] + [(60 + i, good, "fine") for i in range(40)]
    got = {r.doc_id: r for r in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[50].kept and got[50].host_rejected and not got[50].base_failed
    assert got[60].kept


def test_exact_copies(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(d.doc_id, (d.text or "").translate(lower)) for d in docs.collect()]
    got = exact_dedup.group_copies(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        same = [i for i, t in texts if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(same) and r.keep_id == max((i for i in same if i is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)


def test_copies_are_told_apart_when_chunks_share_identifiers(spark):
    long = " ".join(prose(20, 20_000))  # over a hundred chunks
    texts = [long, long.upper(), long[:-1] + "x", "x" + long[1:], "one", "two", "One", "", None, *(f"short {i}" for i in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    expected = sorted(exact_dedup.group_copies(rows).collect())
    assert {r.doc_id: r.keep_id for r in expected}.items() >= {0: 1, 1: 1, 2: 2, 3: 3, 4: 6, 5: 5, 7: 8}.items()
    assert sorted(exact_dedup.group_copies(rows, id_bits=3).collect()) == expected


def test_large_groups_of_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUP", 5)
    rows = spark.range(40).selectExpr("id as doc_id", "if(id < 30, 'same', concat('t', id div 2)) as text")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.group_copies(rows).collect()}
    assert got == {i: (29, 30) if i < 30 else (i | 1, 2) for i in range(40)}


def test_chunks_are_cut_alike_wherever_a_text_lies():
    text = " ".join(prose(8, 5000)).encode()
    assert b"".join(text[a:b] for a, b in zip([0, *exact_dedup.cut_points(text)], exact_dedup.cut_points(text), strict=False)) == text
    assert len(set(exact_dedup.recipe(text)) & set(exact_dedup.recipe(b"some other start " + text))) > 10


def test_bpe_equals_the_reference_tokenizer_and_decodes_exactly(spark, docs):
    tokens = jobs.vocabulary(spark)
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = bpe.decode(bpe.encode(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokens), tokens).collect()
    texts = dict(enumerate(odd_texts()))
    assert len(rows) == len(texts)
    for r in rows:
        assert bytes(r.bytes) == (texts[r.doc_id] or "").encode()
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(texts[r.doc_id] or "")


def test_texts_are_encoded_and_decoded_by_one_worker_a_task(spark, docs):
    tokens = jobs.vocabulary(spark)
    digests = bpe.token_digests(docs, tokens)
    assert digests._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    two_steps = bpe.decode(bpe.encode(docs, tokens), tokens).selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long)", "sha2(ids, 256)", "sha2(bytes, 256)"
    )
    assert sorted(map(str, digests.collect())) == sorted(map(str, two_steps.toDF(*digests.columns).collect()))


def test_near_copies(spark, docs):
    got = {r.doc_id: r.class_id for r in near_dedup.group_near_copies(docs).collect()}
    assert got[6] == got[7] == got[9] == 6 and got[8] == 8  # upper case makes other words
    assert got[0] == got[1] == 0 and got[10] == 10 and got[11] == 11 and got[None] is None


def test_near_copies_among_many_texts_of_one_template(spark):
    words = iter(f"w{x}" for x in np.random.default_rng(9).permutation(100_000))
    template = [next(words) for _ in range(340)]
    texts = []
    for _ in range(300):  # two texts of a pair are 0.82 similar, others 0.74
        shared = [next(words) for _ in range(20)]
        texts += [" ".join(template + shared + [next(words) for _ in range(40)]) for _ in range(2)]
    order = np.random.default_rng(10).permutation(len(texts)).tolist()
    rows = spark.createDataFrame(list(zip(order, texts, strict=True)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.group_near_copies(rows).collect()}
    pairs = list(zip(order[::2], order[1::2], strict=True))
    assert sum(got[a] == got[b] for a, b in pairs) >= 297 and len(set(got.values())) >= 300


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.id: r.class_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(1, 61)} == {1} and {got[i] for i in range(100, 140)} == {100} and {got[i] for i in (200, 201, 202)} == {200}


def test_repeated_passages(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(unique).collect()}
    seen = set()
    for i, text in enumerate(odd_texts()):
        words = split(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[i].n_words, got[i].n_removed, bytes(got[i].kept_text).decode()) == (len(words), sum(gone), kept)


def test_personal_data_by_form_and_context(spark):
    rows = [(i, f"some words then customer number {n} and more") for i, n in enumerate(["4111111111111111", "a@b.example", "+1 (152) 555-8590", "10.0.0.7", "c@d.example", "QX-77-13"])]
    rows += [(10, None), (11, ""), (12, "é🙂 a@b.c.@d.e 256.1.1.1 1.2.3.4.5"), (13, "1 2 " * 3000)]
    got = {r.doc_id: r for r in personal_data.span_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5].spans == "identifier:32:40"  # no known form; the words before it gave it away
    assert got[2].spans == "phone:32:49" and got[0].n_card == 1 and got[3].n_ip == 1
    assert got[12].spans == "email:3:8,email:8:13,ip:24:31" and got[10].spans == got[11].spans == got[13].spans == ""


def test_personal_data_at_the_start_of_a_text_and_after_other_numbers(spark):
    # Made-up addresses and numbers.
    seeds = [f"user{i}@mail.example" for i in range(6)]
    texts = [f"{x} wrote" for x in seeds] + [f"customer number 12 or {x}" for x in seeds] + ["QX-77-13 wrote", "customer number 12 or QX-88-14"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.span_digests(rows).collect()}
    assert got[12] == "identifier:0:8" and got[13] == "identifier:22:30"


def test_url_rules(spark):
    rules = spark.createDataFrame(jobs.URL_RULES + [(None, "/", "block"), ("site.org", "/a/b", "block")], "host string, path string, verdict string")
    urls = {
        "http://a.Example.NET/en/x?q": "allow", "http://example.net/de": "block", "http://net": "allow", "x": "allow", None: "allow",
        "https://site.org/a/bc": "block", "https://site.org/a/c": "allow", "https://notsite.org/a/bc": "allow", "http://x.net?/": "allow",
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_language_on_held_out_texts(spark, data_dir):
    docs = jobs.documents(spark, str(data_dir / "sf0.01"))
    got = jobs.predict_languages(spark, str(data_dir / "sf0.01")).where("held_out").join(docs, "doc_id")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_language_of_texts_without_letters(docs):
    got = {r.doc_id: r for r in language.predict_language(docs, language.learn_prototypes(docs)).collect()}
    assert {got[i].lang_pred for i in (0, 1, 2)} == {"und"} and got[16].lang_pred == "en"
    assert language.predict_language(docs, {}).where("lang_pred != 'und'").isEmpty()


def test_quality_on_held_out_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    right = jobs.score_quality(spark, root).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_learns_from_long_texts_and_scores_odd_ones(spark, docs):
    # Only texts over 100,000 characters have labels.
    texts = [" ".join(prose(i, 20_000)) if i % 2 else "#$ 0101 %& " * 12_000 for i in range(12)]
    long = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_model.train(long, long.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    got = {r.doc_id: r.score for r in quality_model.score_quality(long, model).collect()}
    assert min(got[i] for i in range(1, 12, 2)) > 0.7 > 0.3 > max(got[i] for i in range(0, 12, 2))
    odd = quality_model.score_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    same = {r.doc_id: {x.score for x in odd if x.doc_id == r.doc_id} for r in odd}
    assert all(len(scores) == 1 for scores in same.values()) and same[0] == same[1]
    assert quality_model.score_quality(docs.limit(0), model).isEmpty()


def test_passages_are_spread_over_the_whole_text():
    bag = np.arange(1000)[:, None]
    some = quality_model.spread(bag, 128)[:, 0]
    assert len(some) == 128 and some[0] == 0 and some[-1] == 999 and np.diff(some).max() <= 8
    assert len(quality_model.spread(bag[:5], 128)) == 5


def test_quality_gradients_equal_differences():
    model = quality_model.AttentionModel()
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, first, label = np.random.default_rng(4).random((7, quality_model.INPUTS)), np.array([0, 3]), np.array([1.0, 0.0])

    def loss() -> float:
        score = model.forward(x, first)[0]
        return float(-np.mean(label * np.log(score) + (1 - label) * np.log(1 - score)))

    for name, grad in model.gradients(x, first, label).items():
        flat = model.p[name].reshape(-1)
        flat[0] += 1e-5
        up = loss()
        flat[0] -= 2e-5
        down = loss()
        flat[0] += 1e-5
        assert abs((up - down) / 2e-5 - grad.reshape(-1)[0]) < 1e-4


def test_mixing_meets_its_targets(spark):
    rows = [(i, "w " * 10, "en" if i % 4 else "fr", "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"big": 0.8, "small": 0.2}, "lang": {"en": 0.6, "fr": 0.4}}
    got = mixing.mix(docs, targets, keep=0.3).where("selected")
    n = got.count()
    assert abs(n - 1200) < 120
    assert abs(got.where("source = 'small'").count() / n - 0.2) < 0.04 and abs(got.where("lang = 'fr'").count() / n - 0.4) < 0.05


def test_mixing_meets_its_targets_at_the_defaults(spark):
    rows = [(i, "w " * 10, "en" if i % 20 else "fr", "one") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix(docs, {"lang": {"en": 0.7, "fr": 0.3}})
    used = {r.lang: r.n for r in got.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("uses")).alias("n")).collect()}
    total = sum(used.values())
    assert abs(used["fr"] / total - 0.3) < 0.02 and abs(total / 80_000 - 0.9) < 0.02


def test_every_stage_takes_odd_and_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, "")
            if name == "source mixing":  # may use a document several times
                assert out.subtract(table).isEmpty()
            else:
                assert out.count() <= table.count(), name
            if name != "tokens":
                assert out.columns == docs.columns


def test_operators_on_an_empty_table(spark, docs):
    none = docs.limit(0)
    for run in (host_rules.judge_documents, exact_dedup.group_copies, near_dedup.group_near_copies, mixing.mix,
                repeated_passages.remove_repeated_passages, personal_data.find_personal_data):
        assert run(none).isEmpty()


def test_a_repeated_document_is_kept_once(docs):
    kept = keep_documents(docs, lambda named: named.where("doc_id in (6, 7)"))
    assert sorted(r.doc_id for r in kept.collect()) == [6, 7]


def test_documents_are_returned_as_often_as_they_are_used(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")], "doc_id long, text string")
    uses = F.when(F.col("text") == "b", 3).when(F.col("text") == "c", 0).otherwise(2)
    kept = keep_documents(rows, lambda named: named.select("doc_id", uses.alias("uses")))
    assert sorted((r.text for r in kept.collect())) == list("aabbbdd")


def test_the_mixed_documents_have_the_target_weights(spark):
    rows = [(i, f"w{i} " * 10, "en" if i % 20 else "fr", "one", 10) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    used = {r.lang: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("lang").count().collect()}
    wanted = 400**0.7 / (400**0.7 + 7600**0.7)
    assert abs(used["fr"] / sum(used.values()) - wanted) < 0.02 and used["fr"] > 400


def test_documents_without_an_id_are_judged_one_by_one(spark):
    rows = spark.createDataFrame([(None, "good"), (None, "bad"), (3, "good"), (4, None)], "doc_id long, text string")
    kept = keep_documents(rows, lambda named: named.where("text = 'good'"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(3, "good"), (None, "good")]
