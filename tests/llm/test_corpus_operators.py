"""Corpus operators against plain-Python versions of their rules, on small made-up texts with odd rows."""

import base64
import hashlib
import math
import os
import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitflow.llm import (bpe, decontaminate, language, language_model, neighbours, passages, secrets, simhash,
                         token_counts, warc)
from hitflow.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up vocabulary, so that texts of one "language" look alike.
SYLLABLES = {"aa": ["tho", "ing", "er", "the", "wh"], "bb": ["ció", "que", "ñar", "el", "os"]}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, a long text, and null, empty and blank ones."""
    rng = random.Random(5)
    out = [(i, invented(rng, "aabb"[i % 2 * 2:][:2], rng.randint(3, 200)), "aabb"[i % 2 * 2:][:2]) for i in range(60)]
    base, shared = invented(rng, "aa", 150), invented(rng, "bb", 70)
    for i in range(60, 80):
        edited = base.split()
        edited[i] = "changed"
        out.append((i, " ".join(edited), "aa"))
        out.append((i + 40, f"{invented(rng, 'bb', i % 7)}\n {shared}\t{invented(rng, 'bb', i % 5)}", "bb"))
    out += [(200, base, "aa"), (201, base, "aa"), (202, None, "aa"), (203, "", None), (204, " \n\t ", "bb"),
            (205, "same line again\n" * 900, "aa"), (206, invented(rng, "aa", 9000), "aa"), (207, "12 34", None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last column has a name that the operators use themselves.
    schema = "doc_id long, text string, lang string"
    return spark.createDataFrame(rows, schema).withColumn("score", F.lit("x")).repartition(3).cache()


def test_components_of_a_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(30)], [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}
    assert connected_components(links.limit(0)).count() == 0


def test_keys_meet_for_all_fingerprints_within_four_bits():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = int(rng.integers(0, 1 << 63))
        b = a ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 5), replace=False))
        row, key = simhash.fingerprint_keys(np.array([a, b], np.uint64))
        assert set(key[row == 0]) & set(key[row == 1])


def test_near_duplicate_groups(docs, rows):
    def fingerprint(text):
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text, _ in rows}
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == label:
            break
        label = new
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], label[i]) for i in prints}
    assert simhash.deduplicate(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, docs, rows):
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r["doc_id"] for r in simhash.deduplicate(docs).collect()) == sorted(groups)
    rng = random.Random(8)
    a, b, c, d = (invented(rng, "aa", 80) for _ in range(4))
    # Repeated rows, one id for two texts, and rows without an id.
    odd = [(1, a), (1, a), (1, b), (2, b), (3, c), (None, c), (None, d), (None, d), (4, None), (5, "")]
    kept = simhash.deduplicate(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (3, c), (None, d), (4, None)], key=str)


@pytest.mark.parametrize("index_words", [400_000, 2_000])
def test_repeated_passages(docs, rows, monkeypatch, index_words):
    monkeypatch.setattr(passages, "_INDEX_WORDS", index_words)
    first = {}
    for i, text, _ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(first.get(tuple(w[k:k + 50]), i), i)
    expected = {}
    for i, text, _ in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        expected[i] = " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)
    found = passages.remove_repeated_passages(docs)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == expected
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_tokens_match_the_tokenizers_library(docs, rows):
    odd = [("I'll  go<|endoftext|> now\n\n", None), ("🙂 漢字 \x00", None), ("a" * 3000, None)]
    library, own = Tokenizer.from_file(TOKENIZER), bpe.Vocabulary(open(TOKENIZER, encoding="utf-8").read())
    for text in [t for t, _ in odd] + [t or "" for _, t, _ in rows]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    back = bpe.decode_ids(bpe.encode_texts(docs, TOKENIZER), TOKENIZER)
    assert back.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    assert back.columns == [*docs.columns, "ids", "decoded"]
    once = bpe.encode_and_decode(docs, TOKENIZER)
    assert once.columns == back.columns and once.exceptAll(back).count() == 0 and once.count() == len(rows)
    replaced = bpe.encode_and_decode(docs, TOKENIZER, decoded_col="text")
    assert replaced.exceptAll(back.select(*[c for c in docs.columns if c != "text"], "ids",
                                          F.col("decoded").alias("text"))).count() == 0


def test_section_tokens_add_up(docs, rows):
    library = Tokenizer.from_file(TOKENIZER)
    found = {r["doc_id"]: r for r in token_counts.count_section_tokens(docs, TOKENIZER).collect()}
    middle = F.expr("array(named_struct('start', 3, 'end', length(text) div 2))")
    halves = docs.withColumn("sections", F.when(F.length("text") > 8, middle))
    half = {r["doc_id"]: r for r in token_counts.count_section_tokens(halves, TOKENIZER).collect()}
    for i, text, _ in rows:
        text, encoded = text or "", library.encode(text or "", add_special_tokens=False)
        counts = [0] * (text.count("\n") + 1)
        for start, _ in encoded.offsets:
            counts[text.count("\n", 0, start)] += 1
        assert (found[i]["section_tokens"], found[i]["outside_tokens"]) == (counts, 0)
        inside = sum(3 <= start < len(text) // 2 for start, _ in encoded.offsets)
        assert half[i]["section_tokens"] == ([inside] if len(text) > 8 else [])
        assert half[i]["outside_tokens"] == len(encoded.ids) - (inside if len(text) > 8 else 0)


def test_languages_of_held_out_texts(docs, rows):
    models = language.train(language.sample_texts(docs.where("doc_id % 3 <> 1")))
    found = {r["doc_id"]: r for r in language.identify_languages(docs, models).collect()}
    for i, text, lang in rows:
        if re.search(r"[^\W\d_]", text or "") and i != 205:
            assert found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1
        elif i != 205:
            assert tuple(found[i][c] for c in ("lang_pred", "score", "accepted")) == ("und", 0.0, False)
    none = language.train(language.sample_texts(docs.limit(0)))
    assert {r["lang_pred"] for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_languages_with_long_texts_only_have_a_model(spark):
    rng = random.Random(12)
    long = [(i, invented(rng, "bb", 6000), "bb") for i in range(6)]
    short = [(i, invented(rng, "aa", 50), "aa") for i in range(10, 30)]
    docs = spark.createDataFrame(long + short, "doc_id long, text string, lang string")
    sample = language.sample_texts(docs)
    assert sample.agg(F.max(F.length("text"))).first()[0] == 20_000 < min(len(text) for _, text, _ in long)
    found = language.identify_languages(docs, language.train(sample)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)


def test_language_model_beats_single_tokens(docs, rows):
    counts = language_model.token_counts(docs).cache()
    vocabulary = language_model.frequent_words(counts)
    scored = language_model.score_texts(docs, vocabulary, counts, language_model.train(docs, vocabulary)).collect()
    tokens = {i: [w.lower() for w in words(text)] + [""] for i, text, _ in rows}
    n = {}
    for own in tokens.values():
        for w in own:
            n[w] = n.get(w, 0) + 1
    total = sum(n.values())
    for r in scored:
        base = sum(math.log10((n[w] + 1) / (total + len(n) + 1)) for w in tokens[r["doc_id"]])
        assert r["base_score"] == pytest.approx(base) and r["n_known"] == len(tokens[r["doc_id"]])
    assert sum(r["score"] for r in scored) > sum(r["base_score"] for r in scored)


def test_word_probabilities_add_up_to_one(docs):
    counts = language_model.token_counts(docs).cache()
    vocabulary = language_model.frequent_words(counts)
    model, found = language_model.train(docs, vocabulary), counts.toPandas()
    word, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    group, number = vocabulary.classes(vocabulary.places(word), found["ending"].to_numpy())
    several = group >= vocabulary.own
    assert several.any() and not several.all()
    assert np.array_equal(np.bincount(group, n, len(vocabulary.class_tokens)), vocabulary.class_tokens)
    share = np.ones(len(word))
    share[several] = (n[several] + 1) / vocabulary.mass[group[several] - vocabulary.own]
    classes = np.arange(vocabulary.own, len(vocabulary.class_tokens))
    for before in [(model.start, model.start), (number[0], number[1]), (number[-1], model.start)]:
        context = np.array(before)[:, None]
        known = 10 ** model.log10(np.repeat(context, len(word), axis=1), group) * share
        unseen = 10 ** model.log10(np.repeat(context, len(classes), axis=1), classes) / vocabulary.mass
        assert known.sum() + unseen.sum() == pytest.approx(1, abs=1e-4)


def test_language_model_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, None), (2, "a b"), (2, "a b")], "doc_id long, text string")
    counts = language_model.token_counts(none).cache()
    vocabulary = language_model.frequent_words(counts)
    model = language_model.train(none, vocabulary)
    assert language_model.score_texts(none, vocabulary, counts, model).count() == 0
    scored = language_model.score_texts(some, vocabulary, counts, model).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], abs(round(r["score"], 6))) for r in scored) == [
        (1, 1, 0, 0.0), (2, 3, 0, 0.0), (2, 3, 0, 0.0)]


def test_secrets_and_redaction(spark):
    # All credentials here are made up.
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"é🙂 token = '{digits}' and {key}", "secret:token:abcdefgh password=short", "PASSWD: x1y2z3", None, "", key[:19]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.train_models(secrets.labelled_strings(docs)))
    spans = {r["doc_id"]: [(s["kind"], (r["text"])[s["start"]:s["end"]]) for s in r["secrets"]] for r in found.collect()}
    assert spans == {0: [("assign", f"token = '{digits}"), ("hex", digits), ("access", key)], 1: [],
                     2: [("assign", "PASSWD: x1y2z3")], 3: [], 4: [], 5: []}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(found).collect()}
    assert clean == dict(enumerate(texts)) | {0: "é🙂 [secret]' and [secret]", 2: "[secret]"}


@pytest.mark.parametrize("labelled", [140, 5000])
def test_random_strings_are_found_however_many_digests_are_labelled(spark, labelled):
    # All credentials here are made up.
    rng = random.Random(4)
    digests = [("".join(rng.choices("0123456789abcdef", k=40)), True, "hex") for _ in range(labelled)]
    names = [(invented(rng, "aa", 9).replace(" ", "")[:12], False, None) for _ in range(3000)]
    models = secrets.train_models(spark.createDataFrame(digests + names, "string string, is_secret boolean, rule string"))
    capitals, small = string.ascii_uppercase + string.digits, string.ascii_lowercase
    texts = {"mixed": ["".join(rng.choices(capitals + small, k=40)) for _ in range(200)],
             "capitals": ["".join(rng.choices(capitals, k=40)) for _ in range(200)],
             "ordinary": [invented(rng, "aa", 20).replace(" ", "_")[:40] for _ in range(200)]}
    texts["constants"] = [text.upper() for text in texts["ordinary"]]
    docs = spark.createDataFrame([(k, t) for k, own in texts.items() for t in own], "kind string, text string")
    found = secrets.find_secrets(docs, models).where(F.size("secrets") > 0).groupBy("kind").count()
    share = {r["kind"]: r["count"] / 200 for r in found.collect()}
    assert share["mixed"] > 0.95 and share["capitals"] > 0.9
    assert share.keys() == {"mixed", "capitals"}


def test_benchmark_passages(spark):
    rng = random.Random(9)
    item, other = invented(rng, "aa", 60), invented(rng, "bb", 40)
    near = item.split()
    near[20] = "changed"
    half = " ".join(item.split()[:30])
    texts = [f"{other} {item.upper()} {other}", " ".join(["x", *near, "y"]), half, other, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 3)
             for r in decontaminate.contaminated_passages(docs, items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): round(51 / 61, 3)}
    assert {r["doc_id"] for r in decontaminate.remove_contaminated(docs, items).collect()} == {2, 3, 4, 5}
    assert decontaminate.contaminated_passages(docs, items.limit(0)).count() == 0


def test_every_similar_enough_benchmark_passage_is_found(spark):
    # Made-up passages; the last tenth of each is replaced by one word over and over.
    rng = random.Random(10)
    items = [(i, " ".join(f"{rng.getrandbits(20):x}" for _ in range(60))) for i in range(100)]
    docs = [(i, " ".join(text.split()[:54] + ["again"] * 6)) for i, text in items]
    found = decontaminate.contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                                spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(100)}
    assert {round(r["similarity"], 6) for r in found} == {round(50 / 62, 6)}


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(800, 20))
    points[700:] = points[3]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [None] * 20), (904, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 3")).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = [got.get((q, k + 1)) == j for q in range(0, 700, 20)
            for k, j in enumerate([j for j in np.argsort(-unit @ unit[q], kind="stable") if j != q][:5])]
    assert np.mean(hits) > 0.9
    assert [got[3, k] for k in range(1, 6)] == [700, 701, 702, 703, 704]
    assert max(r["vec_id"] for r in found) < 900


def test_repeated_rows_take_no_neighbours_places(spark):
    rng = np.random.default_rng(6)
    near = rng.normal(size=16) + rng.normal(size=(12, 16)) / 50
    rows = [(i, p.tolist()) for i, p in enumerate(near)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    once = neighbours.nearest_neighbours(vectors, vectors)
    repeated = neighbours.nearest_neighbours(spark.createDataFrame(rows * 6, vectors.schema), vectors)
    columns = ["query_id", "rank", "vec_id"]
    assert once.count() == 60
    assert sorted(map(tuple, repeated.select(columns).collect())) == sorted(map(tuple, once.select(columns).collect()))


def test_every_query_gets_all_neighbours_there_are(spark):
    points = np.random.default_rng(7).normal(size=(5, 64))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {
        (q, k + 1): j for q in range(5) for k, j in enumerate([j for j in np.argsort(-unit @ unit[q]) if j != q])}


def test_archive_gives_records_back(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "http://c/", "")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/w")
    records = warc.read_archive(spark, scratch + "/w")
    found = {r["page_id"]: r for r in records.collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert bytes(found[i]["payload"]) == body
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in range(1, 5)] == [
        ("revisit", 2), ("response", None), ("revisit", 4), ("response", None)]
    for r in warc.record_bytes(records).collect():
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"\r\nContent-Length: (\d+)$", head)[1]) == len(block) - 4
    assert spark.read.parquet(scratch + "/w/payloads").count() == 2
