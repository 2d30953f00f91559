"""Corpus operators on small made-up documents: brute force, round trips and odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabflow.llm import (
    decontamination, language_id, language_model, license_texts, licenses, near_duplicates, packing, secret_scan, sharding,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
COLUMNS = "doc_id bigint, text string, lang string, shard string, slot string, root string, gram string, band string"


def docs_of(spark, texts):
    """Documents numbered from 0, with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "x", "x", "x", "x", "x") for i, t in enumerate(texts)], COLUMNS)


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefg", k=4)) for _ in range(300)]
    out = [None, "", "  \n ", "One", "one", "two words"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=60)
        out.append(" ".join(base))
        for edits in (0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(60)] = rng.choice(vocabulary)
            out.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    return out + [" ".join(rng.choices(vocabulary, k=30_000))]


OPERATORS = {
    "shards": lambda d: sharding.assign_shards(d, sharding.even_tree(1, 2, 2)),
    "passages": lambda d: decontamination.find_passages(d, d.sparkSession.createDataFrame([(1, "A made-up passage of the test, long enough.")], "item_id long, text string")),
    "pieces": lambda d: packing.pack_documents(d, TOKENIZER),
    "secrets": secret_scan.find_secrets,
    "redacted": secret_scan.redact_secrets,
    "licences": lambda d: licenses.find_licenses(d, licenses.NOTICES),
    "groups": near_duplicates.group_near_duplicates,
    "scores": language_model.score_documents,
    "languages": lambda d: d.select("doc_id", language_id.identify(language_id.train(d), d.sparkSession, d["text"])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_no_rows(spark, name):
    nothing = docs_of(spark, []).where("false")
    assert OPERATORS[name](nothing).count() == 0
    odd = spark.createDataFrame([(None, None, *[None] * 6), (None, "", *[None] * 6), (7, "a b", *["x"] * 6), (7, "a b", *["x"] * 6)], COLUMNS)
    rows = OPERATORS[name](odd).count()
    assert rows == {"passages": 0, "licences": 0, "scores": 1}.get(name, 4)


def test_near_duplicate_groups_equal_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    got = near_duplicates.group_near_duplicates(docs_of(spark, texts), shingle_words=4).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), root[i], root[i] == i) for i in range(len(texts))]


def test_sketches_drop_fewer_similar_pairs_than_the_bands_miss():
    """The exact chance for a pair at similarity 0.8 that shares a band."""
    rows, bands, bits = near_duplicates.BAND_ROWS, near_duplicates.BANDS, 64 * near_duplicates.SKETCH_WORDS
    chance = lambda n, d: math.comb(n, d) * 0.2**d * 0.8 ** (n - d)
    no_band = np.ones(1)  # by the number of samples that differ
    for _ in range(bands):
        no_band = np.convolve(no_band, [0, *(chance(rows, d) for d in range(1, rows + 1))])
    odd = np.arange(bits + 1)
    now, dropped = (odd == 0).astype(float), 0.0
    far = near_duplicates.estimated_similarity(odd) < 0.8 - near_duplicates.SKETCH_SLACK
    for d in range(rows * bands + 1):
        dropped += (chance(rows * bands, d) - no_band[d]) * now[far].sum()
        for _ in range(2):  # a sample that differs flips one bit of each sketch
            now = np.append(0, (now * (1 - odd / bits))[:-1]) + np.append((now * odd / bits)[1:], 0)
    assert dropped < no_band.sum() < 1 / 300_000


def test_a_large_group_split_into_tiles_stays_whole(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 3)
    got = near_duplicates.group_near_duplicates(docs_of(spark, [texts[6] + f" {i}" for i in range(40)])).collect()
    assert {r.component_id for r in got} == {0}


def test_shards_grow_only_into_the_new_one_and_follow_weights(spark):
    tree = sharding.even_tree(2, 2, 2)
    grown = sharding.with_new_shard(tree, "region-0", "rack-1", 2.0)
    docs = docs_of(spark, ["é"] * 4000)
    rows = sharding.assign_shards(docs, tree, grown).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    moved = sum(r.grown_shard == 8 for r in rows)
    assert 600 < moved < 1000  # two of ten weights
    for shard, n in Counter(r.shard for r in rows).items():
        assert 400 < n < 600 and sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {(r.size, r.text_crc32) for r in rows} == {(3, zlib.crc32("é".encode()))}


def test_a_reweighted_shard_moves_rows_only_through_its_own_subtrees(spark):
    tree = sharding.even_tree(2, 2, 2)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else 1.0) for s in tree]
    rows = sharding.assign_shards(docs_of(spark, ["x"] * 2000), tree, heavier).collect()
    assert not any(r.shard != r.grown_shard and r.grown_shard >= 4 for r in rows)


def test_packing_is_an_exact_round_trip_with_little_padding(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    whole = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces = packing.pack_documents(docs_of(spark, texts), TOKENIZER).collect()
    for i, ids in enumerate(whole):
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            part = np.array(ids[p.start : p.start + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += p.length
        assert at == len(ids)
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= 2048
    assert len(sequences) <= sum(map(len, whole)) / 2048 + 4


def test_word_by_word_tokens_equal_whole_texts():
    odd = ["don't 'S 3.14", "<|endoftext|> x<|ENDOFTEXT|>", "ΑΣ ΣΑΣ. İx", "x́ ́y", "a\x1cb\x85c\r\nd", "日本 🎉🎉", "K Å ſ"]
    words = packing.WordTokenizer(TOKENIZER)
    got = [np.frombuffer(b, "<u4").tolist() for b in words.encode(odd)]
    assert got == [words.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_passages_are_found_up_to_their_edits(spark):
    passage = "Made up for this test: nine green lanterns swing above the quiet harbour while seven clerks count copper coins until morning comes."
    typos = passage.replace("lanterns", "lamterns").replace("clerks", "clerk").upper()
    other = "Nine green lanterns swing above a different town, where nobody counts anything and mornings come late for everyone who lives there."
    docs = docs_of(spark, [f"Before. {passage} After.", f"x {typos} y", other, None, "", passage[:60]])
    items = spark.createDataFrame([(5, passage), (6, None), (7, "short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    assert set(got) == {0, 1} and got[0].edits == 0 and got[1].edits == 2
    assert f"Before. {passage} After."[got[0].start : got[0].end] == passage.rstrip(".")


@pytest.mark.parametrize("share", [0.05, 0.1, 0.2])
def test_short_passages_are_found_with_all_their_edits(share):
    rng = random.Random(3)
    for size in range(24, 90):
        passage, edits = "".join(rng.choices("abcdefghijklmnop", k=size)), int(size * share)
        changed = list(passage)
        for k in range(edits):
            changed[(k + 1) * size // (edits + 1)] = "z"
        text = "some words before " + "".join(changed) + " and after"
        (passages,) = decontamination.by_gram_length([(1, passage)], share)
        assert [(i, n) for i, _, _, n in passages.find(text)] == [(1, edits)], size


def test_secrets_by_format_and_novelty(spark):
    # All credentials are made up for this test.
    key, code = "AKIA" + "Q7" * 8, "0123456789abcdef01234567"
    texts = [f"password = 'hunter22' {key} {code}", "token=ab token: kf8sK2", "the secret is Zk29dkQ0zPqLm8Vt7Rw2x", "no secrets, only tokens of thanks"]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(docs_of(spark, texts)).collect()}
    assert [(rows[i].n_assign, rows[i].n_access, rows[i].n_hex) for i in range(4)] == [(1, 1, 1), (1, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert rows[0].spans == "assign:0:20,access:22:42,hex:43:67" and rows[1].spans == "assign:9:22"
    assert rows[2].spans.startswith("novel:14:") and rows[3].spans == ""
    clean = [r.text for r in secret_scan.redact_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert "Zk29" not in clean[2] and "hunter22" not in clean[0] and clean[3] == texts[3]


def test_keys_with_few_digits_are_novel_and_long_words_are_not():
    # All keys are made up for this test.
    rng, novelty = random.Random(2), secret_scan.Novelty()
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(letters, k=k)) + digit for k in (16, 20, 32) for digit in ("", "7") for _ in range(100)]
    found = [secret_scan.novel_spans(f"Authorization: Bearer {key} is what they sent.", novelty) for key in keys]
    assert sum(spans == [(22, 3, 22 + len(key))] for key, spans in zip(keys, found, strict=True)) >= 0.99 * len(keys)
    for word in ("internationalization", "uncharacteristically", "counterproductive", "DEFAULT_TOKEN_LIFETIME", "authentication_header", "=" * 40):
        assert not secret_scan.novel_spans(f"the token {word} is only a word", novelty), word


def test_license_lines(spark):
    text = "Intro\nreleased under the MIT license!\n* * Licensed under the Apache License Version 2.0\nLicensed taxi under a bridge"
    got = licenses.find_licenses(docs_of(spark, [text, None]), licenses.NOTICES).collect()
    assert sorted((r.line_no, r.notice, r.dice) for r in got) == [(1, "MIT", 1.0), (2, "Apache-2.0", 1.0)]


def test_language_model_equals_a_plain_computation(spark, texts):
    words = [words_of(t) for t in texts]
    one, two = Counter(w for t in words for w in t), Counter(p for t in words for p in itertools.pairwise(t))
    total = sum(one.values())
    expected = {}
    for i, t in enumerate(words):
        if t:
            score = math.log(one[t[0]] / total)
            for a, b in itertools.pairwise(t):
                score += math.log(two[a, b] / one[a])
            expected[i] = (len(t), round(score, 6))
    docs = docs_of(spark, texts)
    for frequent in (1e-6, 0.002, 0.9):  # all, some and none of the n-grams are scored where they are read
        got = language_model.score_documents(docs.repartition(3), frequent).collect()
        assert {r.doc_id: (r.n_words, round(r.log_score, 6)) for r in got} == expected
    got = language_model.score_against(docs, language_model.count_ngrams(docs)).collect()
    assert {r.doc_id: (r.n_words, round(r.log_score, 6)) for r in got} == expected


def test_unseen_pairs_back_off_to_words(spark, texts):
    corpus, others = [words_of(t) for t in texts[:40]], texts[40:] + ["entirely new words", texts[10] + " new", ""]
    one, two = Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in itertools.pairwise(t))
    total, expected, seen = sum(one.values()), {}, Counter()
    for i, t in enumerate(map(words_of, others)):
        score = 0.0
        for a, b in zip([None, *t], t):
            kind = "first" if a is None and one[b] else "pair" if two[a, b] else "word" if one[b] else "new"
            seen[kind] += 1
            score += math.log({"first": one[b] / total, "pair": two[a, b] / (one[a] or 1), "word": 0.4 * one[b] / total, "new": 0.4 / total}[kind] or 1)
        if t:
            expected[i] = (len(t), round(score, 6))
    assert min(seen[k] for k in ("first", "pair", "word", "new")) > 0
    got = language_model.score_against(docs_of(spark, others), language_model.count_ngrams(docs_of(spark, texts[:40]))).collect()
    assert {r.doc_id: (r.n_words, round(r.log_score, 6)) for r in got} == expected


def test_frequent_ngrams_are_found_in_any_windows(spark):
    rng = np.random.default_rng(2)
    words = [f"w{int(i)}" for i in np.minimum(rng.zipf(1.3, 20_000), 5_000)]
    table = pa.RecordBatch.from_arrays([pa.array([" ".join(words[i : i + 100]) for i in range(0, 20_000, 100)])], names=["text"])
    share, exact = 0.002, {}
    for batch in language_model._count([table]):
        for gram, n in zip(*(c.to_pylist() for c in batch.columns)):
            exact[gram] = exact.get(gram, 0) + n
    for window in (500, 7_000, 10**9):
        (found,) = language_model._often(share, window)([table.slice(i, 5) for i in range(0, 200, 5)])
        near = dict(zip(*(c.to_pylist() for c in found.columns)))
        assert all(near.get(g, 0) >= n - 20_000 * share / 2 and near.get(g, 0) <= n + 1 for g, n in exact.items() if n >= 20_000 * share)
        assert len(near) < 2 / share * 10


def test_words_that_share_half_their_hash_are_counted_apart(monkeypatch):
    alike = np.array([(7 << 32) + 1, (7 << 32) + 2, (7 << 32) + 1], np.uint64)
    monkeypatch.setattr(language_model, "words_by_text", lambda texts: (alike, np.array([0, 3])))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a b a"])], names=["doc_id", "text"])
    (rows,) = language_model._explode(np.array([0], np.uint64), np.zeros(1))([batch])
    assert sorted(rows.column("times").to_pylist()) == [-1, 0, 1, 1, 1, 2]  # the document's words and score, b, two pairs, a


def test_languages_of_documents_kept_out_of_training(spark, small):
    docs = language_id.identified_documents(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id")
    rows = docs.where("held_out and lang is not null").select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_prediction_does_not_depend_on_neighbouring_texts():
    rng = np.random.default_rng(1)
    model = language_id.LanguageModel(["a", "b"], np.vstack([rng.normal(size=(language_id.SLOTS, 2)), np.zeros((1, 2))]), np.zeros(2), 1.0)
    texts = ["x", "", "ab", None, "12 ?", "Hello there", "é", "🎉🚕 🎉", "𐐀𠀀"]
    together = model.predict(texts)
    alone = [model.predict([t]) for t in texts]
    assert together[0] == [lang[0] for lang, _ in alone]
    assert np.allclose(together[1], [score[0] for _, score in alone])
    assert [i for i, lang in enumerate(together[0]) if lang == "und"] == [1, 3, 4, 7]


def test_license_lines_equal_brute_force(spark):
    """Notices with words left out, added and swapped, against the coefficient of every pair."""
    chance = random.Random(5)
    texts = []
    for body in licenses.NOTICES.values():
        for _ in range(30):
            words = body.replace("-", " ").split()
            for _ in range(chance.randrange(4)):
                at = chance.randrange(len(words))
                words[at : at + chance.randrange(2)] = chance.choice([[], ["taxi"], ["Under", "the"]])
                words = words or ["none"]
            texts.append(" ".join(words))

    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return list(zip(words, words[1:]))

    expected = {}
    for i, text in enumerate(texts):
        runs, own = [], pairs(text)
        for name, body in licenses.NOTICES.items():
            known = set(pairs(body))
            for start in range(len(own)):
                best = (0.0, 0)
                for end in range(start, len(own)):
                    run = own[start : end + 1]
                    shared = len(known & set(run))
                    both = len(known) + shared + sum(p not in known for p in run)
                    best = max(best, (2 * shared / both, shared))
                dice, shared = best
                if dice >= 0.8:
                    runs.append((round(2 * shared / dice) - 3 * shared, name, start, dice))
        if runs:
            expected[i] = min(runs)[1::2]
    got = licenses.find_licenses(docs_of(spark, texts), licenses.NOTICES).collect()
    assert {r.doc_id: (r.notice, r.dice) for r in got} == expected and len(got) == len(expected)
    assert len(expected) > 100


def test_license_texts_and_notices_over_lines_or_inside_them(spark):
    known = dict(reversed(license_texts.LICENSE_TEXTS))
    every = [*licenses.NOTICES.items(), *license_texts.LICENSE_TEXTS]
    mit = " ".join(known["MIT"].split())
    texts = [
        "This project is released under the MIT License.",
        "Intro\n\n# Licensed under the Apache\n# License, Version 2.0.\nMore text",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Copyright\n" + textwrap.fill(mit, 70) + "\nthe end of the software",
        "Released under the MIT License.\n" * 3 + "Licensed under CC BY-NC-SA 4.0.",
    ]
    got = licenses.find_licenses(docs_of(spark, texts + [body for _, body in every]), every).collect()
    found = {i: [(r.line_no, r.notice) for r in sorted(got, key=lambda r: r.line_no) if r.doc_id == i] for i in range(len(texts) + len(every))}
    assert [found[i] for i in range(5)] == [
        [(0, "MIT")], [(2, "Apache-2.0")], [(0, "AGPL-3.0")], [(1, "MIT")], [(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "CC-BY-NC-SA-4.0")],
    ]
    assert [found[5 + i] for i in range(len(every))] == [[(0, name)] for name, _ in every]
