"""Phrases, importance resampling and retrieval packing against plain Python, on made-up texts."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from civicpanel.llm import importance, phrases, retrieval_packing

SCHEMA = "doc_id long, text string, lang string, weight string, rank string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 3))) for _ in range(25)] + ["New", "York", "naïve", "x\x00y", "a1"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60, 400]))) for _ in range(40)]
    texts = [re.sub(" é", lambda m: rng.choice([". ", ", é", "\n", "\t"]), t) for t in texts]
    texts += [f"New York {t} city of New York" for t in texts[:15]]
    return texts + [texts[0], "", None, " \t", ".", "one two three " * 300, "Z" * 5000, "日本 語 ü Ü"]


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", "de", None]
    rows = [(i, t, langs[i % 3], "clash", "clash") for i, t in enumerate(made_texts())]
    rows += [(None, "no id", "en", None, None), rows[2]]  # no id; a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, longest, top):
    count, size = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            count.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in count.items() if len(p[1]) > 1 and a >= least}
    covered = {
        (lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and a >= count[lang, p[i:j]]
    }
    out = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in covered:
            cuts = [(1000 * a * size[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]], size[lang]))
    return {
        (lang, i + 1, p.decode(), -a, l, r, n, -s)
        for lang, found in out.items() for i, (s, a, p, l, r, n) in enumerate(sorted(found)[:top])
    }


@pytest.mark.parametrize("least, longest, top, shard", [(3, 5, 2000, 2_000_000), (6, 3, 7, 150), (2, 5, 50, 2000)])
def test_collocations(docs, monkeypatch, least, longest, top, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "GROUP_WORDS", shard)
    monkeypatch.setattr(phrases, "CELL_BITS", 12)  # few cells, so that pairs share them
    got = [tuple(r) for r in phrases.collocations(docs, least, longest, top).collect()]
    wanted = plain_collocations([(r.lang, r.text) for r in docs.collect()], least, longest, top)
    assert len(wanted) > 10 and set(got) == wanted and len(got) == len(wanted)


def test_index_finds_all_runs_on_both_sides():
    words = np.concatenate([[0], np.random.default_rng(1).integers(0, 4, 300), [0]])
    index = phrases.WordIndex(words, 4)
    runs = index.single()
    for k, side in enumerate([0, 1, 0], 2):
        runs = index.extended(runs, side)
        plain = collections.Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1) if all(words[i : i + k]))
        assert {tuple(w): n for w, n in zip(runs.words.tolist(), runs.count.tolist())} == plain


def test_scores_beyond_64_bits(spark):
    value = spark.sql("select (1000BD * (cast(90000000000 as decimal(18,0)) * cast(800000000000000 as decimal(18,0)))) "
                      "div (cast(300000000000 as decimal(18,0)) * cast(700000000000 as decimal(18,0))) as s").first().s
    assert value == 1000 * 90000000000 * 800000000000000 // (300000000000 * 700000000000)


def features(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    return words, [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest, percent, size", [(1, 10, 50_000), (2, 50, 3)])
def test_resampling(spark, docs, monkeypatch, longest, percent, size):
    monkeypatch.setattr(importance.Head.of.__func__, "__defaults__", (size,))  # a small head leaves most to the tail
    target = ["New York city", None, "one two one", made_texts()[3]]
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest, 100, percent)
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()]

    def totals(texts):
        return collections.Counter(zlib.crc32(f.encode()) % 100 for t in texts for f in features(t, longest)[1])

    held, wanted = totals(t for _, t in rows), totals(target)
    sizes = held.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (sizes[0] + 100) / ((held[b] + 1) * (sizes[1] + 100)))) for b in range(100)]
    scored = []
    for doc_id, text in rows:
        words, found = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % 100] for f in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((len(words) < 20, -score, doc_id, len(found), weight))
    most = sum(not few for few, *_ in scored) * percent // 100
    plain = [(d, n, w, -s, i + 1 if i < most else None) for i, (_, s, d, n, w) in enumerate(sorted(scored))]
    assert most > 1 and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs tokenizer files")
@pytest.mark.parametrize("capacity, shard", [(2048, 1_000_000), (64, 500)])
def test_related_documents_are_packed_whole(docs, monkeypatch, capacity, shard):
    from tokenizers import Tokenizer

    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", shard)
    got = retrieval_packing.pack_related(docs, TOKENIZER, capacity).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = []
    for r in docs.where("doc_id is not null").collect():
        wanted.append((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,)))
    ids, pieces = dict(wanted), collections.defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id] += range(r.start, r.start + r.length)
    copies = collections.Counter(d for d, _ in wanted)
    assert {d: sorted(p) for d, p in pieces.items()} == {d: sorted([*range(len(i))] * copies[d]) for d, i in ids.items()}
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity and ends[-1].bit_count() == 1


def test_neighbours_share_rare_words():
    ids = [np.array(i, np.uint16) for i in ([1, 2, 7, 7], [1, 2, 3], [1, 7, 4], [1, 5, 6, 2])]
    holding = np.bincount(np.concatenate([np.unique(i) for i in ids]))
    index = retrieval_packing.Index(ids, retrieval_packing.Statistics(40, 3.0, holding))
    assert index.neighbours(0).tolist() == [0, 2, 1, 3]


def test_no_texts(spark, docs):
    none = docs.limit(0)
    assert phrases.collocations(none).isEmpty()
    assert importance.resample(none, none).isEmpty()
    assert importance.resample(docs, none).count() == docs.where("doc_id is not null").count()
    if os.path.exists(TOKENIZER):
        assert retrieval_packing.pack_related(none, TOKENIZER).isEmpty()
