"""The training-text operators against plain Python, on small made-up rows with odd cases.

Texts, credentials and insults here are invented for the tests.
"""

import base64
import collections
import json
import os
import random
import shutil
import subprocess
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpanel.llm import exact_dedup, fixity, lattice, near_dedup, packing, pieces, quality, secret_scan, token_store, toxicity
from civicpanel.llm.common import components
from civicpanel.llm.words import letter_table, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, block string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 4, 40, 300]))) for _ in range(40)]
    near = texts[3].split() + rng.choices(words, k=60)
    texts += [" ".join(near), " ".join([*near[:50], "changed", *near[51:]]), texts[0], texts[0], "", None, " ", "a\n b  c\t"]
    return texts + ["x" * 20_000, "日本語 text, it's 42% OK…", " ".join(rng.choices(words, k=6000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None, "clash", "clash") for i, t in enumerate(made_texts())]
    rows += [(None, "no id", None, None, None, None, None), rows[2]]  # no id; a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}


@pytest.mark.parametrize("block, print_of", [(8192, F.xxhash64), (7, F.xxhash64), (7, lambda c: F.length(c).cast("long"))])
def test_exact_copies(docs, block, print_of):
    texts = texts_by_id(docs)
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    got = exact_dedup.exact_duplicates(docs.where("length(text) < 5000 or text is null"), block, print_of).collect()
    want = {i: (max(g), len(g)) for t, g in groups.items() for i in g if len(t) < 5000}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want and len(got) == len(want)


def bag(text):
    words = text.lower().split()
    return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else collections.Counter()


@pytest.mark.parametrize("block", [1_000_000, 500])
def test_near_copies(docs, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_RUNS", block)
    bags = {i: bag(t) for i, t in texts_by_id(docs).items()}
    root = {i: i for i in bags}
    for i in sorted(bags):
        for j in sorted(bags):
            either = sum((bags[i] | bags[j]).values())
            if i < j and either and sum((bags[i] & bags[j]).values()) / either >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == root
    assert len(set(root.values())) < len(root) - 2


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, 9, 80), rng.integers(0, 9, 80)
    item, text = np.tile(np.arange(80, dtype=np.uint64), 2), np.repeat([0, 1], 80)
    weight = np.concatenate([left, right])
    first = near_dedup.signatures(text[weight > 0], item[weight > 0], weight[weight > 0], 2, 20_000)
    assert (first[0] == first[1]).mean() == pytest.approx(np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.015)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_very_long_white_space_is_encoded():
    from tokenizers import Tokenizer

    coder = packing.ByteEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for text in ("a" + " " * 5000 + "b", "\n" * 3000, " \n" * 2000 + " x" + "\t" * 1000 + "1", "a" + " " * 2_000_000 + " b"):
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_base64_takes_time_in_proportion():
    lines = [base64.b64encode(random.Random(i).randbytes(48)).decode() for i in range(60_000)]
    start = time.perf_counter()
    secret_scan.find_secrets("\n".join(lines[:15_000]))
    short = time.perf_counter() - start
    secret_scan.find_secrets("\n".join(lines))
    assert time.perf_counter() - start - short < 12 * short


def test_chosen_documents_are_read_by_their_ends(spark, docs, scratch):
    if not TOKENIZERS:
        pytest.skip("needs tokenizer files")
    token_store.write_tokens(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), f"{scratch}/t")
    everything = sorted((r.doc_id, bytes(r.ids)) for r in token_store.read_tokens(spark, f"{scratch}/t").collect())
    chosen = [0, 2, 7, 44, 99_999]
    got = sorted((r.doc_id, bytes(r.ids)) for r in token_store.read_chosen(spark, f"{scratch}/t", chosen).collect())
    assert got == [r for r in everything if r[0] in chosen] and len(got) == 5  # one of the rows is repeated


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, 40), (40, 45), (7, 7), (30, 31), (31, 30)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 21)}, 50: 40, 45: 40, 31: 30}


def test_secrets():
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    key = base64.b64encode(b"\x30\x20" + b"\x02\x1e" + bytes(range(1, 31))).decode()
    kinds = lambda text: [text[a:b] + "|" + k for a, b, k in secret_scan.find_secrets(text)]
    assert kinds(f"see {header}.e30.c2ln end") == [f"{header}.e30.c2ln|signed_token"]
    assert kinds(f"see {key} end") == [f"{key}|encoded_key"]
    assert kinds("x" + base64.b64encode(bytes(range(48))).decode()) == []
    assert kinds("API_KEY = 'abc123' pass token: abc") == ["API_KEY = 'abc123|assign"]
    assert kinds("AKIA" + "A" * 15) == [] and len(kinds("AKIA" + "A" * 16)) == 1
    assert kinds("0123456789abcdef01234567") == ["0123456789abcdef01234567|hex"]
    assert secret_scan.redacted("a password: hunter22 b") == f"a {secret_scan.REDACTED} b"


def key_forms(der):
    """A binary key as text: PEM, the same within JSON (also twice), and hex."""
    body = base64.b64encode(der).decode()
    pem = "\n".join(["-----BEGIN PRIVATE KEY-----", *(body[i : i + 64] for i in range(0, len(body), 64)), "-----END PRIVATE KEY-----", ""])
    return [pem, pem.replace("\n", "\r\n"), json.dumps({"key": pem}), json.dumps(json.dumps(pem)), der.hex(), der.hex().upper()]


def left_of(der, text):
    """The parts of a key that are still in ``text`` after redaction, in pieces of two lines or less."""
    rest = secret_scan.redacted(text)
    body = base64.b64encode(der).decode()
    return [p for p in [*(body[i : i + 64] for i in range(0, len(body), 64)), der.hex()[:64], der.hex().upper()[:64]] if p in rest]


@pytest.mark.parametrize("size", range(90, 142))
def test_keys_with_a_last_line_of_any_length(size):
    # made up for the test: one number within a sequence
    der = bytes([0x30, 0x81, size + 3, 0x02, 0x81, size]) + random.Random(size).randbytes(size)
    for text in key_forms(der):
        for around in (text, f"/usr/share/certificates/private\nis\n{text}\nnext line", f"{text}\\nmore"):
            assert [k for *_, k in secret_scan.find_secrets(around) if k == "encoded_key"] == ["encoded_key"]
            assert left_of(der, around) == []


@pytest.mark.skipif(not shutil.which("openssl"), reason="needs openssl")
@pytest.mark.parametrize("kind", ["EC -pkeyopt ec_paramgen_curve:P-521", "RSA -pkeyopt rsa_keygen_bits:1024", "RSA", "ED25519"])
def test_generated_keys(kind):
    command = ["openssl", "genpkey", "-outform", "DER", "-algorithm", *kind.split()]
    der = subprocess.run(command, capture_output=True, check=True).stdout
    if der.startswith(b"-----"):  # some versions write text whatever the form
        der = base64.b64decode("".join(der.decode().split("\n")[1:-2]))
    for text in key_forms(der):
        assert "encoded_key" in [k for *_, k in secret_scan.find_secrets(text)] and left_of(der, text) == []


def test_public_keys_end_with_their_line():
    # made up for the test
    blob = b"".join(len(f).to_bytes(4, "big") + f for f in (b"ssh-rsa", b"\1\0\1", bytes(range(64))))
    line = base64.b64encode(blob).decode()
    assert secret_scan.redacted(f"ssh-rsa {line}\nssh-rsa") == f"ssh-rsa {secret_scan.REDACTED}\nssh-rsa"


def test_secret_rows(docs):
    got = secret_scan.scan_secrets(docs).collect()
    assert len(got) == docs.where("doc_id is not null").count() and not any(r.found for r in got)
    assert secret_scan.redact_secrets(docs).exceptAll(docs).isEmpty()


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5, 900], list(range(0, 5000, 7))])
def test_elias_fano_round_trip(values):
    ends = token_store.EliasFano.of(np.array(values, np.int64))
    assert ends.values().tolist() == values
    assert [ends.select(i) for i in range(len(values))] == values


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_files(spark, docs, scratch):
    from tokenizers import Tokenizer

    tokenizer = f"{TOKENIZERS}/word_bpe_49k.json"
    token_store.write_tokens(docs.dropDuplicates(["doc_id"]), tokenizer, f"{scratch}/tokens")
    library, start = Tokenizer.from_file(tokenizer), 0
    texts = texts_by_id(docs)
    for r in token_store.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        want = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, want)
        start += len(want)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packed_sequences(docs):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), texts_by_id(docs)
    rows = packing.packed(docs.dropDuplicates(["doc_id"]).repartition(5)).orderBy("sequence_id", "offset").collect()
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) for r in rows)
    fill = collections.Counter()
    for r in rows:
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    total = sum(map(len, ids.values()))
    assert sum(fill.values()) == total and max(fill.values()) <= 1024 and len(fill) <= -(-total // 1024) + 2


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_pieces_equal_the_library():
    import sentencepiece

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    texts = [t or "" for t in made_texts()] + ["Hello  world ", " lead", "aaaaaaaaaaaaaa   b😀"]
    coder = pieces.PieceCoder(model)
    got = coder.encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)
    assert [coder.decode(g) for g in got] == texts


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    vectors = [*base, *(base[:30] + 0.2 * rng.standard_normal((30, 16))), base[0], 3 * base[1]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0, 2.0])]
    got = {r.vec_id: r for r in lattice.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 50
    assert got[90].component_id == 0 and got[91].component_id == 1
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 106))


def test_toxicity_learns_from_document_labels():
    rng = random.Random(1)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(80)]
    texts, toxic = [], []
    for i in range(400):
        sentences = [rng.choices(plain, k=8) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)][3] = rng.choice(["zorgface", "quagbrain"])
        texts.append(". ".join(" ".join(s) for s in sentences))
        toxic.append(i % 4 == 0)
    model = toxicity.fit(texts[:300], np.array(toxic[:300]))
    score, where = toxicity.score_texts([*texts[300:], ""], model, letter_table())
    assert ((score[:-1] >= 0.5) == toxic[300:]).all() and score[-1] == 0
    for text, spans in zip(texts[300:], where):
        assert all("zorgface" in text[s["start"] : s["end"]] or "quagbrain" in text[s["start"] : s["end"]] for s in spans)


def test_quality_scores(spark, docs):
    rows = docs.where("doc_id is not null").toPandas().fillna({"text": ""})
    model = quality.fit(rows, np.where(rows.index % 3 == 0, np.nan, rows.index % 2))
    got = quality.score_quality(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)


def test_quality_learns_from_all_unlabelled_documents(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(12_000):
        good = i % 2
        words = rng.choices(plain, k=10) + ["fine" if good else "poor"] * rng.randint(0, 2)
        if i >= 600 and i % 200 == 1:
            words.append("seldom")  # in 57 good documents, none of them labelled
        rows.append((i, " ".join(words), "en", f"s{good}", 100, None, None))
        labels += [(i, good)] * (i < 600)
    model = quality.fit_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int"))
    weight = lambda word: quality.text_view([word]).dot(model.text)[0] - model.text[-1]
    assert weight("seldom") > 0.1 and weight("fine") > 0 > weight("poor") and weight("never") == 0


def test_fixity_audit(spark):
    rows = [(f"a{k}", i * 90_000, i, f"body {k} {i}") for k in range(3) for i in range(40)]
    bad = [r for r in rows if r[:2] != ("a1", 450_000)]
    bad = [(*r[:3], "changed") if r[:2] == ("a1", 900_000) else r for r in bad] + [("a2", 5, 99, "new")]
    frame = lambda r: spark.createDataFrame(r, "archive string, offset long, record_id long, payload string")
    got = {(r.archive, r.offset, r.fault) for r in fixity.audit(frame(rows), frame(bad)).collect()}
    assert got == {("a1", 450_000, "missing"), ("a1", 900_000, "altered"), ("a2", 5, "unexpected")}
    assert fixity.audit(frame(rows), frame(rows)).isEmpty()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).isEmpty() and near_dedup.near_duplicates(none).isEmpty()
    assert secret_scan.scan_secrets(none).isEmpty()
    assert packing.pack(none.select("doc_id", F.lit(1).alias("length"))).isEmpty()


def test_word_spans():
    texts = ["It's 5, ok", "", "é"]
    words = split_words(texts, letter_table())
    found = [texts[t][s - words.offset[t] : e - words.offset[t]] for t, s, e in zip(words.text, words.start, words.end)]
    assert found == ["It", "s", "5", "ok", "é"]
