"""Whole results of the corpus jobs - columns, folds, digests - against plain-Python versions, on small written tables."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from hitflow.llm import bpe, language, language_model, passages, secrets, simhash, warc

# Made-up syllables and credentials.
SYLLABLES = {"aa": ["tho", "ing", "er", "the", "wh"], "bb": ["ció", "que", "ñar", "el", "os"]}
KEYS = ["AKIA" + "Z9" * 9, "password: hunter22x", 'API_KEY = "abc.def-123"', "0123456789abcdef" * 2, "token=short AKIAB"]


def words(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)

    def invented(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))

    langs = ["aa", "bb"] * 40
    out = {i: (f"{invented(lang, 70)} {rng.choice(KEYS)} É🙂 {invented(lang, 9).title()}", lang) for i, lang in enumerate(langs)}
    out |= {100: out[3], 101: (f"{invented('aa', 4)}\n{out[6][0]}", "aa"), 102: (None, "aa"), 103: ("", None),
            104: (" \t\n", "bb"), 105: ("12 + 3", None), 106: ("漢" * 40, None), 107: ("\U00031350", None)}
    return out


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, lang, "Score") for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, Ids string").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    pages = [(i, [None, "", "<p>é</p>", f"<p>{i}</p>"][i % 4]) for i in range(20)]
    spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "page_id", "concat('http://example.org/', page_id) url", "html").write.parquet(f"{path}/pages.parquet")
    return path


def result(df, columns):
    assert df.columns[:len(columns)] == columns
    rows = df.collect()
    found = {r[0]: tuple(r)[1:len(columns)] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, tables, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    expected = {}
    for i, (text, _) in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), sha256(np.array(ids, "<u4").tobytes()),
                       sha256(library.decode(ids, skip_special_tokens=False)))
    assert result(bpe.token_digests(spark, tables), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) == expected


def test_documents_without_repeated_passages(spark, tables, texts):
    first, expected = {}, {}
    for i in sorted(texts):
        own = words(texts[i][0])
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        gone = {j for k, w in enumerate(windows) if first.setdefault(w, i) < i for j in range(k, k + 50)}
        expected[i] = len(own), len(gone), sha256(" ".join(w for j, w in enumerate(own) if j not in gone))
    assert expected[100][1] and expected[101][1]
    found = passages.deduplicate_passages(spark, tables)
    assert result(found, ["doc_id", "n_words", "n_removed", "kept_sha256"]) == expected


def test_fingerprint_groups(spark, tables, texts):
    prints = {}
    for i, (text, _) in texts.items():
        own = words(text, lower=True)
        shingles = [" ".join(own[k:k + 4]) for k in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    expected = {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert result(simhash.simhash_groups(spark, tables), ["doc_id", "fingerprint", "component_id"]) == expected


def test_language_model_folds_and_base_scores(spark, tables, texts):
    tokens = {i: [*words(text, lower=True), ""] for i, (text, _) in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held_out[i] for w in own)
    total = sum(counts.values())
    found = result(language_model.score_documents(spark, tables), [
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    assert {i: r[:4] for i, r in found.items()} == {
        i: (held_out[i], len(own), sum(w in counts for w in own), total) for i, own in tokens.items()}
    for i, own in tokens.items():
        assert found[i][4] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert found[i][5] < 0


def test_secrets_of_documents(spark, tables, texts):
    rules = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24)]
    found = result(secrets.scan_documents(spark, tables), [
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    assert found.keys() == texts.keys()
    for i, (text, _) in texts.items():
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, rule, least) in enumerate(rules)
                 for m in re.finditer(rule, text or "") if len(m[1]) >= least]
        base = [span for _, _, span in sorted(spans)]
        assert found[i][:4] == (*(sum(rank == k for _, rank, _ in spans) for k in range(3)), sha256(",".join(base)))
        assert set(base) <= set(found[i][4].split(",")) or not base


def test_archived_pages(spark, tables):
    html = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    last = {body: i for i, body in sorted(html.items())}
    assert result(warc.archive_pages(spark, tables), [
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]) == {
        i: (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
            *(("response", None) if last[body] == i else ("revisit", last[body]))) for i, body in html.items()}


def test_languages_of_documents(spark, tables, texts):
    found = result(language.identify_documents(spark, tables), ["doc_id", "held_out", "lang_pred", "score"])
    assert {i: r[0] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= score <= 1 for _, _, score in found.values())
    for i, (text, lang) in texts.items():
        if i < 102:
            assert found[i][1] == lang
        else:
            assert (found[i][1] == "und") == (not any(c.isalpha() for c in text or "")), i
