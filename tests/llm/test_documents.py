"""Operators on documents against brute force, exact round trips and odd rows."""

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarterlens.llm import (
    bytemodel,
    language,
    licenses,
    mixing,
    notices,
    pieces,
    scoring,
    sharding,
    simhash,
    tokens,
    walks,
)
from tests.llm.conftest import sentence


def test_simhash_groups_equal_brute_force(docs, texts, nothing):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in texts.items()}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], label[r.doc_id])
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_chains_of_near_fingerprints_are_one_group(spark):
    prints = [(i, (1 << (2 * i)) - 1) for i in range(1, 20)] + [(50, -1)]
    links = simhash.near_links(spark.createDataFrame(prints, "id long, bits long"))
    from quarterlens.llm.components import connected_components
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 20)}


def test_language_spans_and_texts_without_letters(spark):
    rows = [(0, "the cat sat there then", "en"), (1, "der hund und das pferd", "de"), (2, "это кошка", "ru")]
    model = language.train(spark.createDataFrame(rows * 3, "doc_id int, text string, lang string"))
    mixed = "the cat sat there der hund und das pferd"
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (4, "кошка"), (5, "")], "doc_id int, text string")
    found = {r.doc_id: r for r in language.identify(asked, model, penalty=2.0).collect()}
    assert [(mixed[s.start:s.end], s.lang) for s in found[1].spans] == [
        ("the cat sat there", "en"), ("der hund und das pferd", "de")]
    assert found[4].lang_pred == "ru" and found[4].score == 1
    assert all((found[i].lang_pred, found[i].score, found[i].spans) == ("und", 0, []) for i in (2, 3, 5))


def test_scripts_of_no_known_language_have_no_score(spark):
    model = language.train(spark.createDataFrame([("the cat", "en"), ("der hund", "de")], "text string, lang string"))
    names, share, spans = language.label_texts(["кошка там", "кошка the cat"], model, 2.0)
    assert names == ["de", "en"] and share.tolist() == [0, 6 / 11]
    assert spans.to_pylist() == [[], [{"start": 6, "end": 13, "lang": "en"}]]


def test_language_path_is_the_best_one():
    scores = np.random.default_rng(1).normal(size=(7, 3)).astype(np.float32)

    def value(path):
        return sum(scores[i, p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))

    best = max(np.ndindex(*[3] * 7), key=value)
    assert tuple(language.best_path(scores, np.array([7]), 0.7)) == best


def test_labelling_memory_follows_a_block_and_not_the_batch(monkeypatch):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 1500)) for _ in range(160)]
    counts = np.random.default_rng(3).random((language.BUCKETS, 5)).astype(np.float32)
    model = language.LanguageModel(list("abcde"), counts, np.ones((len(language.SCRIPTS) + 1, 5), bool))
    alone = [language.label_texts([t], model, 1.0) for t in texts]
    monkeypatch.setattr(language, "BLOCK_CHARS", 1 << 14)

    def peak(some: list[str]) -> int:
        tracemalloc.start()
        try:
            language.label_texts(some, model, 1.0)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(texts) < 2 * peak(texts[:20])
    names, share, spans = language.label_texts(texts, model, 1.0)
    assert (names, share.tolist(), spans.to_pylist()) == (
        [n[0] for n, _, _ in alone], [s[0] for _, s, _ in alone], [p.to_pylist()[0] for _, _, p in alone])


def test_unlabelled_corpus_has_no_language(nothing, docs):
    found = language.identify(docs, language.train(nothing)).select("lang_pred").distinct().collect()
    assert [r[0] for r in found] == ["und"]


def test_pieces_equal_the_library_and_decode_exactly(docs, texts):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.encode_documents(docs).collect()
    assert len(rows) == docs.count() and all(r.round_trip for r in rows)
    for r in rows:
        if "▁" not in (texts[r.doc_id] or ""):  # the library would turn this character into a space
            assert r.piece_ids == library.encode(texts[r.doc_id] or "")


def unspaced_texts() -> list[str]:
    """Invented texts with few or no spaces, in several scripts."""
    rng = __import__("random").Random(4)
    latin, han, mixed = "abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x4E00, 0x5000))) + "数据获取一个，。", \
        "abcдежз数据一个的-=12 é\r\u200b한"
    return ["".join(rng.choices(latin, k=100_000)), "\n".join("".join(rng.choices(han, k=700)) for _ in range(50)),
            "".join(rng.choices("абвгдежзик", k=5000)), *["".join(rng.choices(mixed, k=n)) for n in range(1, 1500, 50)],
            "a" * 5000, "x" + "ha" * 2500, "-" * 5001, "".join(rng.choices("0123456789", k=5000)), "a" + " " * 5000 + "b"]


def test_pieces_of_unspaced_texts_equal_the_library():
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    codec, given = pieces.PieceCodec(pieces.default_model()), unspaced_texts()
    for text, ids in zip(given, codec.encode(given)):
        assert ids.tolist() == library.encode(text) and codec.decode(ids) == text


def test_tokens_of_long_white_space():
    import tiktoken
    ranks = tokens.read_ranks(tokens.default_ranks())
    whole = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = tokens.Encoder(ranks)
    for text in ("x" + " " * 20_000 + "abc", "\n" * 20_000 + "1", "\t" + " " * 20_000, " " * 10_001 + "\x1cz",
                 "a" + " " * 9_999 + "b" + " \n" * 9_000 + "é" + " " * 10_000 + "."):
        assert encoder.encode(text).tolist() == whole.encode_ordinary(text)
    assert len(encoder.encode("x" + " " * 1_000_000 + "a")) > 2


def test_line_tokens_add_up_to_the_whole_text(docs, nothing):
    for r in tokens.count_tokens(docs).collect():
        assert r.n_tokens == sum(s.tokens for s in r.sections)
    assert tokens.count_tokens(nothing).count() == 0


def test_crossing_tokens_go_to_the_larger_part():
    assert tokens.attribute(np.array([2, 6, 10, 12]), np.array([0, 3, 8, 12])).tolist() == [0, 1, 1, 2]


def test_edited_texts_stay_alike(docs, texts):
    rows = walks.edit_test(docs).collect()
    assert len(rows) == docs.count()
    order = sorted(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        after = texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        if r.doc_id != 1:  # the repeated row follows itself
            assert r.edited_sha256 == hashlib.sha256(walks.edited(text, after).encode()).hexdigest()
        assert r.n_chars == len(text)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[30].fingerprint == by_id[31].fingerprint == by_id[3].fingerprint
    assert np.mean([by_id[i].near_edited for i in range(1, 29)]) > 0.6 > 0.3 > by_id[5].near_next


def test_base_scores_equal_their_definition(docs, texts):
    rows = scoring.score_documents(docs, F.expr("doc_id % 3 != 0")).collect()
    split = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    known = Counter(w for i, words in split.items() if i % 3 for w in words) + Counter(split[1])
    total = known.total()
    for r in rows:
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in split[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.score < 0
        assert (r.n_tokens, r.n_known) == (len(split[r.doc_id]), sum(known[w] > 0 for w in split[r.doc_id]))


def test_scoring_without_training_text(docs):
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in scoring.score_documents(docs, F.lit(False)).collect())


def test_scores_tell_a_text_from_its_words_in_another_order(spark):
    line = "one small step for a man and then one giant leap"
    rows = [(0, f"{line} " * 5), (1, line), (2, " ".join(sorted(line.split())))]
    found = scoring.score_documents(spark.createDataFrame(rows, "doc_id int, text string"), F.expr("doc_id = 0"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[1].base_score == pytest.approx(by_id[2].base_score) and by_id[1].score > by_id[2].score + 3


def test_the_fifth_byte_back_is_a_context_of_its_own():
    found, inside, _ = bytemodel.windows([b"a----x", b"b----y"] * 3)
    found, times = np.unique(found[inside], return_counts=True)
    model = bytemodel.empty_model(bytemodel.context_keys(found, bytemodel.SHORT), times)
    scores = dict(zip(found.tolist(), bytemodel.log10_probabilities(model, found, times)))
    seen = int(bytemodel.windows([b"a----x"])[0][5])
    assert times[found == seen] == 3 and scores[seen] > np.log10(0.5)


def test_bytes_after_the_same_context_add_up_to_one():
    found, inside, _ = bytemodel.windows([b"the cat sat on the mat", b"", b"then"])
    found, times = np.unique(found[inside], return_counts=True)
    shared = int(bytemodel.windows([b"the c"])[0][4]) & (1 << 8 * bytemodel.BEFORE) - 1
    every = np.array([byte << 8 * bytemodel.BEFORE | shared for byte in range(256)])
    new = np.setdiff1d(every, found)
    found, times = np.append(found, new), np.append(times, np.zeros(len(new), int))
    model = bytemodel.empty_model(bytemodel.context_keys(found, bytemodel.SHORT), times)
    bytemodel.step(model, bytemodel.slopes(model, found, times))
    model.refined = bytemodel.outcomes(model, found, times)
    scores = bytemodel.log10_probabilities(model, found, times)
    assert (10 ** scores[np.isin(found, every)]).sum() == pytest.approx(1)


def test_notices_are_found_whole_or_nearly(spark):
    rng = random.Random(2)
    filler = sentence(rng, 300)
    grant = notices.QUOTED[1][1]
    rows = [(1, f"{filler} {grant.upper()}\n{filler}"), (2, filler), (3, None), (4, "released under the mit license"),
            (5, grant.replace("copy", "version")), (6, " ".join(grant.split()[:8])), (7, ""), (8, "mit")]
    templates = licenses.notices(spark)
    found = licenses.scan(spark.createDataFrame(rows, "doc_id int, text string"), templates).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (4, "MIT")}
    assert next(r.first_word for r in found if r.doc_id == 1) == 300
    assert licenses.scan(spark.createDataFrame(rows, "doc_id int, text string"), templates.limit(0)).count() == 0


def test_each_license_is_told_from_its_relatives(spark):
    header = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    terms = ("Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other "
             "materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE AUTHORS")
    third = ("Neither the name of the author nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    texts = {"Licensed under the MIT License": "MIT", "// SPDX-License-Identifier: MIT": "MIT",
             "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
             header.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
             header.format("General Public License", "2"): "GPL-2.0-or-later",
             header.format("Affero General Public License", "3"): "AGPL-3.0-or-later",
             terms.format(""): "BSD-2-Clause", terms.format(third): "BSD-3-Clause"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {}
    for row in licenses.scan(docs, licenses.notices(spark)).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    exact = {name for name in texts.values()}
    assert {i: found[i] & exact for i in found} == {i: {name} for i, name in enumerate(texts.values())}


def test_notices_equal_a_plain_search_for_shingles(spark):
    """Notices with a few changed words, alone or within other text, against a search without bands."""
    def runs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}, words

    rng, known = random.Random(3), notices.known_notices()
    texts = []
    for _, notice, _ in known * 3:
        words = notice.split()
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join([sentence(rng, rng.randint(0, 60)), *words, sentence(rng, rng.randint(0, 60))]))
    expected = set()
    for i, text in enumerate(texts):
        held, words = runs(text)
        for t, (_, notice, share) in enumerate(known):
            wanted, own = runs(notice)
            if len(own) < 5:
                held_short = {tuple(words[k:k + len(own)]) for k in range(len(words))}
                hit = tuple(own) in held_short
            else:
                hit = len(wanted & held) >= share * len(wanted)
            if hit:
                expected.add((i, t))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r.doc_id, r.template_id) for r in licenses.scan(docs, licenses.notices(spark)).collect()}
    assert found <= expected and len(expected) > 150
    assert len(found) >= 0.99 * len(expected)


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(40):
        text = sentence(rng, rng.randint(60, 200))
        texts.append(text)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(text))
            texts.append(text[:at] + rng.choice(["", "x", "new words"]) + text[at + rng.randint(0, 3):])
    texts += [texts[0], texts[0], None, "", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = walks.embed([t or "" for t in texts])
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in np.flatnonzero((prints == prints[i]).mean(axis=1) >= walks.NEAR))
                 for i in range(len(texts))]
    found = {r.doc_id: r.class_id for r in walks.near_copies(walks.fingerprints(docs)).collect()}
    assert sorted(found) == list(range(len(texts)))
    assert found == dict(enumerate(label))
    assert sum(i != first for i, first in enumerate(label)) > 30
    assert walks.near_copies(walks.fingerprints(docs.limit(0))).count() == 0


@pytest.mark.parametrize("piece_rows", [walks.PIECE_ROWS, 7])
def test_near_copies_lose_no_link_at_the_threshold(spark, monkeypatch, piece_rows):
    """Chains whose links differ in as many symbols as allowed, spread so that few of them stand together."""
    monkeypatch.setattr(walks, "PIECE_ROWS", piece_rows)
    draw = np.random.default_rng(5)
    prints = []
    for _ in range(60):
        symbols = draw.integers(0, 16, walks.SYMBOLS)
        symbols[:5] = 3  # one band that all of them share
        for _ in range(4):
            prints.append("".join(f"{s:x}" for s in symbols))
            at = draw.choice(np.arange(5, walks.SYMBOLS), walks.FAR, replace=False)
            symbols[at] = (symbols[at] + draw.integers(1, 16, walks.FAR)) % 16
    order = draw.permutation(len(prints)).tolist()
    rows = spark.createDataFrame([(i, prints[k]) for i, k in enumerate(order)], "doc_id long, fingerprint string")
    first = {}
    for i, k in enumerate(order):
        first.setdefault(k // 4, i)
    found = {r.doc_id: r.class_id for r in walks.near_copies(rows).collect()}
    assert found == {i: first[k // 4] for i, k in enumerate(order)}


def test_shards_are_even_and_gapless(docs, nothing):
    rows = sharding.reshard(docs.withColumn("old_shard", F.col("doc_id").cast("int") % 3), 4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.reshard(nothing.withColumn("old_shard", F.lit(0)), 4).count() == 0


def test_transfers_move_only_the_excess():
    blocks = [(i, 0, 10) for i in range(8)] + [(i, 1, 10) for i in range(8, 12)]
    target = sharding.plan_transfers(blocks, 3)
    assert Counter(target.values()) == {0: 4, 1: 4, 2: 4}
    assert sum(target[i] != old for i, old, _ in blocks) == 4


def test_rates_meet_reachable_targets(spark):
    rows = [(i, 100, [1.0, 0.0] if i % 4 else [0.2, 0.8]) for i in range(40)]
    shares = spark.createDataFrame(rows, "doc_id long, tokens long, shares array<double>")
    found = mixing.mixing_rates(shares, [0.6, 0.4]).collect()
    assert all(r.rate >= 0 for r in found)
    assert sum(r.tokens * r.rate * r.shares[1] for r in found) == pytest.approx(1600, rel=0.01)


def test_mixing_without_labels_keeps_documents(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.mix(docs, labels).count() == docs.count()
