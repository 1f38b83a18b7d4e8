"""Collocations, URL rules and tokenizer alignment against plain calculations, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterlens.llm import alignment, collocations, urls
from tests.llm.conftest import sentence


def plain_collocations(rows, minimum, top, longest=5):
    count, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in count.items():
        kept = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= minimum}
        inside = {q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if q[i:j] != q and 100 * b >= 100 * f[q[i:j]]}
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def phrases(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices("a A b c dé e\xa0 of the in".split(" "), k=rng.randint(0, 60))) + rng.choice(". ,x\n\t"),
             rng.choice(["aa", "bb", None])) for _ in range(150)]
    rows += [(t, "aa") for t in (None, "", " \t", ".", "ab " * 3000, "one two three four five six. " * 40)]
    rows += [(" ".join(rng.choices("p q r s".split(), k=900)), "aa")]
    rows += [("to be or not to be that is the question for one and all", "bb")] * 30
    return rows


@pytest.mark.parametrize("block_words", [50, 1 << 20])
def test_collocations_equal_plain_counts(spark, phrases, nothing, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(collocations, "SLICE_WORDS", 20 * block_words)
    docs = spark.createDataFrame([(*r, 7, "x") for r in phrases], "text string, lang string, n int, phrase string")
    found = collocations.collocations(docs.repartition(5), minimum=10, top=60).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(phrases, 10, 60)
    assert collocations.collocations(nothing).count() == 0


def test_what_a_block_hands_on_does_not_grow_with_its_frequent_phrases():
    rng = random.Random(4)
    text = "\n".join(sentence(rng, 12).strip(".").lower() for _ in range(300))
    pieces = [line.split() for line in text.split("\n")]
    words = list(dict.fromkeys(w for piece in pieces for w in piece))
    block = pa.table({"lang": ["en"], "text": [text], "shared": [[False] * 300], "times": [[2] * 300]})
    numbers = pa.table({"code": range(1, len(words) + 1), "id": range(1, len(words) + 1)})
    slices = collocations._slices(block, numbers, 5, 7)
    assert slices.num_rows == len(set(slices["slice"].to_pylist())) == 7
    # One row of numbers for each position that another word follows, not one for each phrase.
    assert sum(len(t) // 8 for t in slices["times"].to_pylist()) == sum(len(piece) - 1 for piece in pieces)
    count = Counter(tuple(p[i:i + m]) for p in pieces for m in range(2, 6) for i in range(len(p) - m + 1))
    for minimum in (1, 6):
        found = [row for i in range(slices.num_rows)
                 for row in collocations._frequent_phrases(slices.slice(i, 1), minimum, 5).to_pylist()]
        named = {tuple(words[i - 1] for i in row["ids"]): row["a"] for row in found}
        assert len(named) == len(found) > 0
        assert named == {p: 2 * n for p, n in count.items() if 2 * n >= minimum}


def test_chunks_share_only_their_closing_words():
    rng = random.Random(1)
    text = ". ".join(sentence(rng, n) for n in (500, 3, 8, 2000, 1, 1, 4, 9, 33))
    found = list(collocations.chunks(text, 4))
    own = [re.split(r"[ \n]", chunk)[:-4 if shared else None] for chunk, shared in found]
    assert len(found) > 20 and {s for _, s in found} == {True, False}
    assert [w for words in own for w in words] == text.replace(".", "").split()


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_url_verdicts_equal_a_scan_of_all_rules(spark):
    rng = random.Random(2)
    hosts = ["org", "a.org", "b.a.org", "com", "x.com", "borg"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12", "/en//", "/fr/a/b"]
    rules = [urls.Rule(h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.4]
    asked = [f"http://{s}{h}{p}{e}" for s in ("", "www.", "A.", ".") for h in hosts for p in paths
             for e in ("", "?q=/en/", "#/", "3/x")]
    asked += [None, "", "org/", "://", "x://org", "http://org://a", "http://org:80/en/", "http://İ.org/" + "a/" * 20000]
    rows = [(i, u, "p", "h") for i, u in enumerate(asked)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id int, url string, path string, host string")
    found = urls.judge(pages, rules).collect()
    assert len(found) == len(rows) + 1
    assert all(tuple(r)[1:] == plain_verdict(asked[r.page_id], rules) for r in found)
    assert urls.judge(pages.limit(0), rules, default="block").count() == 0
    assert {r.verdict for r in urls.judge(pages, [], default="block").collect()} == {"block"}


def test_rules_must_be_well_formed():
    with pytest.raises(ValueError):
        urls.build_trie([urls.Rule("org", "en", "allow")])


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranks = {}
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        import base64
        ranks = {int(i): base64.b64decode(t) for t, i in map(bytes.split, lines)}
    assert ByteLevel().decode(["Ġa"]) == " a"
    links, groups = {}, {}
    for key, text in texts.items():
        if not text:
            continue
        data = (" " + text).encode()
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text)
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        a_bytes = [ranks[i] for i in a]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            continue
        a_end, b_end = np.cumsum(list(map(len, a_bytes))).tolist(), np.cumsum(list(map(len, b_bytes))).tolist()
        cuts, i, j, out = sorted({*a_end} & {*b_end}), 0, 0, []
        for cut in cuts:
            x, y = a_end.index(cut, i) + 1, b_end.index(cut, j) + 1
            out.append((a[i:x], b[j:y]))
            i, j = x, y
        groups[key] = (len(a), len(b), out)
        i = j = 0
        links[key] = []
        while i < len(a) and j < len(b):
            links[key].append((a[i], b[j]))
            here = min(a_end[i], b_end[j])
            i, j = i + (a_end[i] == here), j + (b_end[j] == here)
    return links, groups


def test_alignment_equals_a_plain_walk(spark, docs, texts, nothing, monkeypatch):
    rows = docs.select("doc_id", "text", F.lit("x").alias("pair"), F.lit(1).alias("block"))
    more = {50: "<|endoftext|> a </s>", 51: "tab\t end  \r\n two  spaces ", 52: "  lead", 53: "a;\r\n\r\n  b", 54: " "}
    every = texts | more
    rows = rows.unionByName(spark.createDataFrame([(i, t, "x", 1) for i, t in more.items()], rows.schema))
    links, groups = plain_alignment(every)
    # The first document's row is there twice.
    count = Counter(p for key, found in links.items() for p in found * (2 if key == 1 else 1))
    top = {}
    for (_, b), n in count.items():
        top[b] = max(n, top.get(b, 0))
    assert 37 not in links and 53 in links
    for steps in (1 << 20, 100):
        monkeypatch.setattr(alignment, "STEP_CHARS", steps)
        monkeypatch.setattr(alignment, "BLOCK_CHARS", 16 * steps)
        found = alignment.align_tokenizers(rows).collect()
        assert len(found) == len(every) + 1
        for r in found:
            if r.doc_id not in links:
                assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
                continue
            n_a, n_b, parts = groups[r.doc_id]
            text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in parts)
            met = links[r.doc_id]
            assert tuple(r)[1:] == (n_a, n_b, len(parts), len(met), sum(count[p] == top[p[1]] for p in met),
                                    sum(count[p] for p in met), hashlib.sha256(text.encode()).hexdigest())
    assert alignment.align_tokenizers(nothing.select("doc_id", "text")).count() == 0


def test_very_long_runs_are_encoded_whole(spark):
    rows = [(1, " " * 1_000_000 + "x"), (2, "x" * 100_000), (3, "日本語" * 50_000)]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_a > 0 and r.n_links >= max(r.n_a, r.n_b) for r in found)
