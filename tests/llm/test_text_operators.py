"""Text operators against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import re
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderwell.llm import (
    bpe, digest_index, hidden_markov, language_id, licenses, metric_search, mixing, near_dedup, quality, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, digest string"
LONG = " ".join(f"word{k % 997}" for k in range(30_000))


@pytest.fixture(scope="module")
def rows():
    base = [f"w{k}" for k in range(100)]
    near, far = base[:50] + ["changed"] + base[51:], base[:70] + [f"x{k}" for k in range(30)]
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), None, "", "one two", "ONE two", LONG,
             "Licensed under the Apache License, Version 2.0. The MIT License, the mit license!", "été 日本 🙂"]
    made = [(k, t, "en" if k % 2 else None, None if k % 3 else "a", "x", "y") for k, t in enumerate(texts)]
    return [*made, made[6], (None, "one two", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_follow_links_and_leave_empty_texts_alone(docs, none):
    found = {r.doc_id: r for r in near_dedup.link_near_duplicates(docs).collect()}
    assert [found[k].component_id for k in range(11)] == [0, 0, 2, 0, 4, 5, 6, 6, 8, 9, 10]
    assert [found[k].n_shingles for k in (0, 4, 5, 6)] == [97, 0, 0, 1]
    assert found[None].kept
    stays = near_dedup.drop_near_duplicates(docs)
    assert stays.columns == docs.columns
    assert sorted(r.doc_id for r in stays.where("doc_id is not null").collect()) == [0, 2, 4, 5, 6, 6, 8, 9, 10]
    assert near_dedup.link_near_duplicates(none).count() == 0


def test_the_pipeline_compares_five_word_shingles(spark):
    words = [f"w{k}" for k in range(44)]
    # One changed word leaves 37 of 45 four-word shingles in common, but 35 of 45 five-word ones.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:22], "changed", *words[23:]]))], "doc_id long, text string")
    assert near_dedup.drop_near_duplicates(docs).count() == 1
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_large_groups_of_near_copies_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SKETCH_BLOCK", 8)
    monkeypatch.setattr(near_dedup, "SET_BLOCK", 4)
    random = np.random.default_rng(5)
    # Texts drift away from the first one, so many are linked only by way of others.
    texts, words = [], [f"w{k}" for k in range(80)]
    for k in range(90):
        words = list(words)
        words[random.integers(80)] = f"new{k}"
        texts.append(" ".join(words))
    order = random.permutation(90)
    sets = {int(i): {tuple(t.split()[j:j + 4]) for j in range(77)} for i, t in zip(order, texts)}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min(label[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    docs = spark.createDataFrame([(int(i), t) for i, t in zip(order, texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.link_near_duplicates(docs).collect()} == label


def test_the_digest_index_keeps_the_largest_id_and_remembers_batches(spark, docs, none):
    index = digest_index.create_index(spark, buckets=4)
    found = {r.doc_id: r for r in digest_index.find_exact_copies(docs, index).collect()}
    assert (found[0].keep_id, found[3].kept, found[0].group_size) == (3, True, 2)
    assert (found[6].keep_id, found[6].group_size, found[None].kept) == (7, 4, False)
    assert found[4].keep_id == 5
    assert digest_index.find_exact_copies(none, index).count() == 0
    later = spark.createDataFrame([(99, "One Two", None, None, None, None), (98, "new", None, None, None, None)], SCHEMA)
    assert [r.doc_id for r in digest_index.drop_exact_copies(later, index).collect()] == [98]
    stays = digest_index.drop_exact_copies(docs, digest_index.create_index(spark, buckets=4))
    assert sorted(r.doc_id for r in stays.collect()) == [1, 2, 3, 5, 7, 8, 9, 10]


def test_another_session_reopens_the_index_and_a_repeated_batch_gets_its_answer(spark, docs, tmp_path):
    folder = str(tmp_path / "index")
    first = digest_index.create_index(spark, folder, buckets=4)
    stays = sorted(r.doc_id for r in digest_index.drop_exact_copies(docs, first, "monday").collect())
    spark.sql(f"DROP TABLE {first}")  # as in a session whose catalog doesn't know the table
    again = digest_index.create_index(spark, folder, buckets=16)
    assert sorted(r.doc_id for r in digest_index.drop_exact_copies(docs, again, "monday").collect()) == stays
    assert digest_index.drop_exact_copies(docs, again, "tuesday").count() == 0
    assert spark.table(again).count() == len(stays)


def test_exact_copies_equal_grouping_all_texts(spark):
    random = np.random.default_rng(8)
    some = ["a b", "A b", "a  b", "Été", "été", "", None, "c"]
    texts = [some[k] for k in random.integers(len(some), size=200)]
    groups: dict[str, list[int]] = {}
    for k, t in enumerate(texts):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""), []).append(k)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = digest_index.find_exact_copies(docs, digest_index.create_index(spark)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        k: (own[-1], len(own), k == own[-1]) for own in groups.values() for k in own}


def test_raked_weights_meet_their_targets(spark, docs, none):
    cells = spark.createDataFrame([("a", "en", "t", 90), ("a", "de", "t", 10), ("b", "en", "t", 30), ("b", "de", "u", 70)],
                                  "source string, lang string, topic string, n_tokens long")
    share = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.7, "de": 0.3}}
    targets = {m: spark.createDataFrame([*t.items()], "category string, target double") for m, t in share.items()}
    fitted = mixing.rake(cells, targets)
    for margin, wanted in share.items():
        got = {r[margin]: r.w for r in fitted.groupBy(margin).agg(F.sum("weight").alias("w")).collect()}
        assert got == pytest.approx(wanted, abs=1e-4)
    mixed = mixing.mix_documents(docs).collect()
    assert len(mixed) == docs.count() and not any(r.sampled for r in mixed if r.n_tokens == 0)
    assert mixing.sample_mix(docs).columns == docs.columns
    assert mixing.mix_documents(none).count() == mixing.sample_mix(none).count() == 0


def plain_targets(tokens: dict[str, int], size: float) -> dict[str, float]:
    """Tempered shares of a sample, none above 95% of what its category has."""
    wanted = {c: n ** mixing.TEMPER for c, n in tokens.items()}
    low, high = 0.0, 1e9
    for _ in range(200):
        factor = (low + high) / 2
        shares = {c: min(factor * w, mixing.SCARCEST * tokens[c] / size) for c, w in wanted.items()}
        low, high = (factor, high) if sum(shares.values()) < 1 else (low, factor)
    return shares


@pytest.mark.parametrize("rare", [None, 50])
def test_the_sample_has_the_size_asked_for_and_meets_its_targets(spark, rare):
    random = np.random.default_rng(4)
    sizes = {"source": [60, 25, 10, 5], "lang": [80, 15, 5], "topic": [90, 8, 2]}
    made = [(f"s{i}", f"l{j}", f"t{k}", int(1000 * a * b * c * random.uniform(0.3, 3)) + 1) for i, a in enumerate(sizes["source"])
            for j, b in enumerate(sizes["lang"]) for k, c in enumerate(sizes["topic"])]
    # One language with hardly any text must not shrink the sample.
    made += [("s0", "rare", "t0", rare)] if rare else []
    counted = spark.createDataFrame(made, "source string, lang string, topic string, n_tokens long")
    rate = {(r.source, r.lang, r.topic): r.probability for r in mixing.plan_mix(counted).collect()}
    assert all(0 < p <= 1 for p in rate.values())
    expected = sum(n * rate[tuple(cell)] for *cell, n in made)
    assert expected == pytest.approx(mixing.KEEP * sum(r[3] for r in made), rel=1e-4)
    for k in range(3):
        have = {c: sum(r[3] for r in made if r[k] == c) for c in {r[k] for r in made}}
        got = {c: sum(r[3] * rate[r[:3]] for r in made if r[k] == c) / expected for c in have}
        assert got == pytest.approx(plain_targets(have, expected), rel=1e-4)


def test_targets_that_exclude_each_other_are_reported(spark):
    cells = spark.createDataFrame([("a", "en", "x", 100), ("b", "de", "x", 100)], "source string, lang string, topic string, n_tokens long")
    targets = {"source": {"a": 0.9, "b": 0.1}, "lang": {"en": 0.1, "de": 0.9}}
    with pytest.warns(UserWarning, match="can't be met together"):
        mixing.rake(cells, {m: spark.createDataFrame([*t.items()], "category string, target double") for m, t in targets.items()}, 0.4)


def test_pieces_join_to_the_encoding_of_the_whole(docs):
    definition = bpe.tokenizer_file()
    whole, cut = bpe.Encoder(definition, piece_chars=10**9), bpe.Encoder(definition, piece_chars=40)
    for text in ("a" * 500, "ab " * 300, "日本語 テキスト" * 60, "x<|endoftext|>" * 50, " \n  \t" * 90, "it's we'll!!'s" * 40):
        assert cut.encode(text).tolist() == whole.encode(text).tolist()
        assert cut.decode(cut.encode(text)) == text
    both = bpe.decode_documents(bpe.encode_documents(docs, definition), definition).collect()
    assert all(r.decoded == (r.text or "") for r in both)


def test_licenses_are_found_at_their_words(docs, none):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    phrases = [(m.label, m.start) for m in found[9].matches if m.phrase]
    assert phrases == [("apache", 3), ("mit", 9), ("mit", 12)]
    assert "apache-2.0" in {m.label for m in found[9].matches}
    assert found[4].n_words == 0 and not found[8].matches
    assert licenses.scan_licenses(none).count() == 0


def test_vector_search_equals_comparing_all(spark):
    random = np.random.default_rng(1)
    points = [random.normal(size=8).round(1).tolist() for _ in range(300)]
    table = [*enumerate(points), (300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, points[0]), (304, [1.0])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in metric_search.search_top(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    whole = {k: np.floor(np.array(v, np.float32).astype(float) * 256) for k, v in [*enumerate(points), (303, points[0])]}
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        assert [got[q, i + 1] for i in range(5)] == [(k, -s) for s, k in best]
    assert len(got) == 30


def test_base_likelihood_counts_words_and_ends(docs, rows, none):
    found = hidden_markov.score_documents(docs, F.lit(True)).collect()
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()), None] for r in rows]
    every = [w for own in words for w in own]
    count = {w: every.count(w) for w in set(every) if w in {"one", "two", None}}
    expected = sum(log10((count[w] + 1) / (len(every) + len(set(every)) + 1)) for w in ("one", "two", None))
    assert {r.train_tokens for r in found} == {len(every)}
    assert [r.base_score for r in found if r.doc_id == 6] == pytest.approx([expected] * 2)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    assert hidden_markov.score_documents(none, F.lit(True)).count() == 0


def test_every_training_pass_counts_all_tokens(docs, monkeypatch):
    passes, update = [], hidden_markov.WordModel.update
    monkeypatch.setattr(hidden_markov.WordModel, "update", lambda model, counts: (passes.append(counts), update(model, counts))[1])
    tokens = hidden_markov.score_documents(docs, F.lit(True)).first().train_tokens
    states = hidden_markov.STATES
    starts, emitted = ([c[a:b].sum() for c in passes[1:]] for a, b in ((0, states), (states + states * states, None)))
    assert starts == pytest.approx([docs.count()] * hidden_markov.PASSES, rel=1e-4)
    assert emitted == pytest.approx([tokens] * hidden_markov.PASSES, rel=1e-4)


def test_languages_are_told_apart(spark):
    # Made-up sentences of two invented languages.
    words = {"xx": ["kato", "miru", "tanaki", "sora"], "yy": ["brugh", "skelf", "dwimp", "ost"]}
    random = np.random.default_rng(2)
    made = [(k, " ".join(random.choice(words[lang], 60)), lang) for k, lang in enumerate(["xx", "yy"] * 20)]
    parser = language_id.learn(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "sora kato miru"), (2, "skelf ost brugh"), (3, None), (4, "12 !"), (None, "tanaki")],
                                "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, parser).collect()}
    assert found == {1: "xx", 2: "yy", 3: "und", 4: "und", None: "xx"}


def test_related_languages_in_another_script_are_told_apart(spark):
    # Made-up sentences: two invented languages share half of their words, and all texts open alike.
    words = {"xx": "като миру сора дом",
             "yy": "като миру ість їжак"}
    random = np.random.default_rng(6)
    opening = "the same english opening line " * 40
    made = [(k, opening + " ".join(random.choice(words[lang].split(), 1500)), lang) for k, lang in enumerate(["xx", "yy"] * 10)]
    parser = language_id.learn(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert (parser.usual < 0.5).all() and parser.usual[0] != parser.usual[1]
    unseen = [" ".join(random.choice(words[lang].split(), 30)) for lang in ["xx", "yy"] * 20]
    assert parser.predict(pa.array(unseen))[0] == ["xx", "yy"] * 20


def test_without_labels_or_documents_the_classifiers_have_defined_results(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()} == {0.0}
    scored = quality.score_quality(docs.withColumn("quality_score", F.lit("old")), quality.learn(docs, labels))
    assert scored.columns == [*docs.columns, "quality_score"]
    assert {r.quality_score for r in scored.collect()} == {0.5}
    found = language_id.identify_languages(docs, language_id.learn(none)).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert toxicity.score_toxicity(none, toxicity.learn(none, labels)).count() == 0
    assert quality.score_quality(none, quality.learn(none, labels)).count() == 0


def test_gradients_equal_differences_of_the_loss():
    w = toxicity.windows_of(pa.array(["tea boat lamp river", "grump stone tea", "a"]))
    network, label = toxicity.Network(), np.array([0.0, 1.0, 1.0])

    def loss() -> float:
        logit = network.forward(w, w.index).astype(np.float64)
        return float(np.mean(np.logaddexp(0, logit) - label * logit))

    found = network.gradients(w, w.index, label)
    for name, values in network.p.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), values.shape)
        before, step = values[at], np.float32(1e-2)
        values[at] = before + step
        above = loss()
        values[at] = before - step
        below = loss()
        values[at] = before
        assert found[name][at] == pytest.approx((above - below) / (2 * step), rel=0.02, abs=1e-4), name


def test_encoding_equals_the_tokenizers_library(rows):
    definition = bpe.tokenizer_file()
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    encoder = bpe.Encoder(definition, piece_chars=40)
    for text in {r[1] or "" for r in rows}:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_classifiers_tell_unseen_documents_apart(spark):
    # Made-up documents: the word grump makes one toxic, and capitals make one poor.
    random = np.random.default_rng(3)
    plain = [" ".join(random.choice(["tea", "boat", "lamp", "river", "stone", "green"], 50)) for _ in range(120)]
    marked = [t + " grump " + t if k % 2 else t for k, t in enumerate(plain)]
    network = toxicity.fit(pa.array(marked[:100]), np.arange(100) % 2, 0.5)
    assert ((network.score(pa.array(marked[100:])) >= 0.5) == (np.arange(20) % 2 == 1)).all()
    assert network.score(pa.array([None, ""])).tolist() == [0.5, 0.5]
    docs = spark.createDataFrame([(k, t.upper() if k % 2 else t) for k, t in enumerate(plain)], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, 1 - k % 2) for k in range(100)), (None, 1), (7, None)], "doc_id long, label int")
    scored = quality.score_quality(docs, quality.learn(docs, labels)).collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in scored if r.doc_id >= 100)
