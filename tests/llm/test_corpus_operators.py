"""The corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import sys

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billflow.llm import bpe, contamination, disclosure, exact_dedup, language, line_dedup, passages, quality, set_join, warc
from billflow.llm.components import connected_components
from billflow.llm.storage import saved

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, row int, score string"


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, null, empty and long texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(120).split(), text(60)
    texts = [None, "", "  \n\t ", "one", "ONE", "two words", text(9000)]
    texts += [text(rng.randrange(5, 200)) for _ in range(40)]
    texts += [texts[10], texts[10].upper(), texts[11], texts[11]]
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randrange(0, 5)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [f"{text(20)}\n{passage} {text(15)}" for _ in range(12)]
    return [(i * 3, t, None, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, no_docs):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(_lower(text or ""), []).append(doc_id)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for text, ids in groups.items():
        for doc_id in ids:
            row = got[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), doc_id == max(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_one_row_of_repeated_rows_and_null_ids_stays(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as _id", "2 as _body", "3 as _slot")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "a", "b"]


def test_quotient_filters_merge_without_loss():
    import numpy as np
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 500, 300).astype(np.uint64) << np.uint64(55) for _ in range(4)]
    merged = {}
    for section in {s["section"] for p in parts for s in exact_dedup.quotient_filter(p, 3)}:
        found = [(s["remainders"], s["counts"]) for p in parts for s in exact_dedup.quotient_filter(p, 3) if s["section"] == section]
        for remainder, count in zip(*exact_dedup.merge_sections(found)):
            merged[section << 61 | int(remainder)] = int(count)
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert merged == dict(zip(values.tolist(), counts.tolist()))


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates(docs, rows, no_docs, n, percent):
    sets, label = {}, {}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(_lower(text or ""))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        label[doc_id] = doc_id
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert set_join.near_duplicates(no_docs, n, percent).count() == 0


def test_a_row_without_id_links_others(spark):
    """The texts are made up for the test: only the middle one is near to both others."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:185]), " ".join(words[:170])]
    docs = spark.createDataFrame(list(zip((1, None, 3), texts)), "doc_id long, text string")
    assert [r.component_id for r in set_join.near_duplicates(docs, 4, 90).collect()] == [1, 1, 1]
    assert [r.component_id for r in set_join.near_duplicates(docs.where("doc_id > 0"), 4, 90).orderBy("doc_id").collect()] == [1, 3]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001), (5, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(201)} | {1000: 1000, 1001: 1000}


@pytest.mark.parametrize("window", [50, 8])
def test_repeated_passages(docs, rows, no_docs, window):
    first = {}
    words = {i: WORDS.findall(t or "") for i, t, *_ in rows}
    for i, w in words.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs, window).collect()}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert passages.drop_repeated_passages(no_docs, window).count() == 0


def test_copies_of_a_text_are_settled_as_a_whole(spark, monkeypatch):
    """Made-up texts: whole copies, some without id or with a repeated one, beside texts that share a part."""
    written = []
    monkeypatch.setattr(passages, "saved", lambda frame, label: written.append(saved(frame, label)) or written[-1])
    words, short = [f"w{i}" for i in range(3000)], " ".join(f"s{i}" for i in range(20))
    text = " ".join(words)
    rows = [(i, text) for i in [None, None, 9, 3, 3, *range(10, 40)]] + [(2, short), (8, short), (None, None), (4, None)]
    rows += [(1, f"a {' '.join(words[100:200])} b"), (5, f"c {' '.join(words[500:600])} d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in passages.drop_repeated_passages(docs).collect()))
    first = (3, 3000, 100, " ".join(words[:100] + words[200:]))
    expected = [(0, 0, 0, ""), (0, 3000, 3000, ""), (0, 3000, 3000, ""), (1, 102, 0, rows[-2][1]), (2, 20, 0, short), first, first,
                (4, 0, 0, ""), (5, 102, 100, "c d"), (8, 20, 0, short), *[(i, 3000, 3000, "") for i in [9, *range(10, 40)]]]
    assert got == expected
    assert sum(frame.count() for frame in written) < len(words)


def test_covers_hold_every_difference():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(spark, no_docs, keep_first):
    texts = [None, "", "Shared line\n own 1", *[f" shared LINE\t\nown {i}\n\nshared line" for i in range(12)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = line_dedup.with_kept_text(line_dedup.repeated_lines(docs, min_docs=10, keep_first=keep_first)).orderBy("doc_id").collect()
    assert [r.kept_text for r in got[:3]] == ["", "", "Shared line\n own 1" if keep_first else " own 1"]
    assert all(r.kept_text == f"own {r.doc_id - 3}\n" and r.n_dropped == 2 for r in got[3:])
    assert line_dedup.repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("small_blocks", [200_000, 0])
def test_archives_round_trip_and_reject_quoted_records(spark, tmp_path, monkeypatch, small_blocks):
    """Payloads made up for the test quote whole archive records. Spark's settings would cut
    the files differently once the records are fetched."""
    monkeypatch.setattr(warc, "BROADCAST_BLOCKS", small_blocks)
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    long = "x" * 1500
    pages = [(1, "http://a/\r\nx", quoted * 30), (2, None, None), (3, "http://b/", long), (4, "http://c/", long),
             (5, "http://d/", "WARC/1.1\r\n"), (6, "http://e/", "é\r\n\r\n" + quoted), (7, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_warc(frame, str(tmp_path / "a"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")  # records then cross block borders
    try:
        records = warc.read_warc(spark, str(tmp_path / "a")).withColumn("id", warc.record_id(F.col("header")["warc-record-id"]))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {r.id: r for r in records.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    for page_id, _, html in pages:
        assert bytes(got[page_id].payload) == (b"" if page_id == 3 else (html or "").encode())
    assert got[3].header["warc-type"] == "revisit" and got[3].header["warc-refers-to"] == "<urn:x-record:4>"


def test_archives_of_version_1_0_and_other_files(spark, tmp_path):
    """The records are made up for the test."""
    record = lambda version, body: b"WARC/%s\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (version, len(body), body)
    bodies = [b"one", b"quotes WARC/1.0\r\nand WARC/1.x", b"", b"last"]
    (tmp_path / "old.warc").write_bytes(b"".join(record(v, b) for v, b in zip((b"1.0", b"1.0", b"1.1", b"1.0"), bodies)))
    got = warc.read_warc(spark, str(tmp_path / "old.warc")).orderBy("offset").collect()
    assert [bytes(r.content) for r in got] == bodies
    (tmp_path / "other.warc").write_bytes(b"no archive")
    with pytest.raises(Exception, match="does not begin with a WARC record"):
        warc.read_warc(spark, str(tmp_path / "other.warc")).count()


def test_near_copies_without_or_with_equal_ids(spark):
    """The texts are made up for the test."""
    base = [f"w{i}" for i in range(100)]
    copies = lambda prefix: [" ".join([prefix + w for w in base] + [f"end{i}"]) for i in range(3)]
    rows = [(None, t) for t in copies("a")] + [(7, t) for t in copies("b")] + list(zip((9, None, 8), copies("c"))) + [(None, None), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((str(r.doc_id), (r.text or "")[:1]) for r in kept) == [("1", ""), ("7", "b"), ("8", "c"), ("None", ""), ("None", "a")]


def test_entities_and_terms_that_reveal_them(spark, no_docs):
    """Names and numbers are made up for the test."""
    texts = [f"note {i} call zorblatt on +49 170 5550100 today" for i in range(5)]
    texts += [None, "", "é a@b.co_d@e.fr 1.2.3.4.5.6.7.8 256.1.1.1 x 4111 1111 1111 1111 x 4111111111111112", "call me today"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in disclosure.find_disclosures(docs).collect()}
    kinds = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in got[i].spans]
    assert kinds(0)[0] == ("phone", "+49 170 5550100") and ("term", "zorblatt") in kinds(0)
    assert got[5].spans == [] and got[6].spans == [] and got[8].spans == []
    assert kinds(7) == [("email", "a@b.co"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111")]
    clean = docs.join(disclosure.find_disclosures(docs).select("doc_id", "spans"), "doc_id").where("doc_id = 7").select(
        disclosure.sanitised_text(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "é [EMAIL][EMAIL] [IP].[IP] 256.1.1.1 x [CARD] x 4111111111111112"
    assert disclosure.find_disclosures(no_docs).count() == 0


def test_terms_are_hidden_wherever_they_stand(spark):
    """Names and numbers are made up for the test."""
    filler = "plain words " * 20
    texts = [f"Zorblatt {i} {filler} reach +49 170 5550100 or quux@example.org" for i in range(5)]
    texts += ["seen with zorblatt, and ZORBLATT again", "quux@example.org", f"nothing {filler}"] + [f"{filler} {i} reach or example" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"] for r in disclosure.find_disclosures(docs).collect()}
    assert got == {i: ["Zorblatt"] if i < 5 else ["zorblatt", "ZORBLATT"] if i == 5 else [] for i in range(len(texts))}


def test_short_names_and_codes_reveal_too(spark):
    """Names and numbers are made up for the test."""
    texts = [f"ask {name} on {number} today" for name, number in
             (("Kim", "+49 170 5550100"), ("R2D2", "+49 170 5550101"), ("김", "+49 170 5550102"), ("हिंदी", "+49 170 5550103")) for _ in range(4)]
    texts = [f"{text} {'so ' * i}" for i, text in enumerate(texts)] + [f"ask so on today {i % 7}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"] for r in disclosure.find_disclosures(docs).collect()}
    assert got == {i: [text.split()[1]] if i < 16 else [] for i, text in enumerate(texts)}


def test_benchmark_passages(docs, rows, spark, no_docs):
    texts = {i: t or "" for i, t, *_ in rows}
    source = WORDS.findall(texts[30])
    near = " ".join(source[:4] + ["changed"] + source[5:10])
    items = spark.createDataFrame([(1, " ".join(source[:14])), (2, None), (3, "!?"), (4, "one"), (5, near), (4, "ONE")],
                                  "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination_report(docs, items).collect()}
    assert (got[30].n_hit, got[30].item_ids, got[30].contaminated) == (14, ["1"], True)
    assert {i for i, r in got.items() if r.contaminated} == {i for i, t in texts.items() if _lower(t) == "one" or
                                                            _lower(" ".join(source[:10])) in _lower(t)}
    loose = contamination.find_passages(docs, items, slop=2).where("not exact and doc_id = 30").collect()
    assert any(5 in r.item_ids for r in loose)
    assert contamination.contamination_report(no_docs, items).count() == 0


def test_changed_passages_are_found_whichever_words_are_missing(spark):
    """Made-up texts: two of ten words are replaced, and all of them also stand elsewhere."""
    words, filler = [f"rare{i}" for i in range(10)], [f"common{i}" for i in range(9)]
    texts, found = [], set()
    for a, b in itertools.combinations(range(10), 2):
        changed = [filler[i % 9] if i in (a, b) else w for i, w in enumerate(words)]
        found.add(len(texts))
        texts.append(" ".join(filler[:a] + changed[:5] + ["inserted"] + changed[5:] + filler))
    texts += [" ".join(filler + words[i:i + 7] + filler) for i in range(4)]  # too few words
    texts += [" ".join(w for word in words for w in [word] + filler) for _ in range(2)]  # too far apart
    texts += [f"{words[0]} {' '.join(filler)}"] * 3 + [None, "", " ".join(words)]
    found.add(len(texts) - 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(words)), ("b", "unseen words only"), ("c", "inserted"), ("d", None)], "item_id string, text string")
    got = contamination.find_passages(docs, items, slop=1).collect()
    assert {r.doc_id for r in got if r.item_ids == ["a"]} == found
    assert [r.doc_id for r in got if r.item_ids == ["a"] and r.exact] == [len(texts) - 1]
    assert {r.doc_id for r in got if r.item_ids == ["c"]} == set(range(45)) and not any("b" in r.item_ids for r in got)


@pytest.fixture(scope="module")
def two_languages(spark):
    """Made-up prose in two invented languages; the second is of poor quality."""
    rng = random.Random(3)
    speak = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))
    rows = [(i, speak(["ka", "to", "mi"]) if i % 2 else speak(["sch", "ung", "er"]) + " $$$ !!", "aa" if i % 2 else "bb", i % 2)
            for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_language_of_held_out_documents(spark, two_languages, no_docs):
    model = language.train_language_model(two_languages.where("doc_id % 4 < 2"))
    held = language.identify_languages(two_languages.where("doc_id % 4 >= 2"), model)
    assert held.where("lang = lang_pred and score > 0.5").count() == held.count() == 200
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r) for r in language.identify_languages(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language.train_language_model(no_docs) is None


def test_quality_of_held_out_documents(spark, two_languages, no_docs):
    labels = two_languages.where("doc_id % 4 < 2").select("doc_id", "quality")
    model = quality.train_quality_model(two_languages, labels)
    held = quality.score_quality(two_languages.where("doc_id % 4 >= 2"), model)
    assert held.where("(score > 0.5) = (quality = 1)").count() == held.count() == 200
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    assert quality.train_quality_model(two_languages, labels.limit(0)) is None
    assert quality.score_quality(no_docs, None).count() == 0


def test_bpe_equals_the_library_and_decodes(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, own = Tokenizer.from_file(path), bpe.BpeTokenizer(bpe.tokenizer_definition(path))
    texts = [t or "" for _, t, *_ in rows] + ["<|endoftext|> a<|endoftext|>", "don't we'LL", " \n\n x  y\x1c", "aaaa" * 500,
                                             "日本語 ½³ 😀", "²x"]
    encoded = list(own.encode_batch(texts))
    for text, ids in zip(texts, encoded):
        want = reference.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == want
        assert own.decode(ids) == text
    back = bpe.decode_ids(bpe.encode_texts(docs, bpe.tokenizer_definition(path)), bpe.tokenizer_definition(path))
    assert back.where("decoded != coalesce(text, '')").count() == 0


def test_preparing_a_corpus_loads_no_pandas_into_workers(spark, tmp_path, monkeypatch):
    # Texts made up for the test: copies, near copies, long and short ones.
    texts = [" ".join(f"w{i * k % 50}" for k in range(60)) for i in range(1, 30)]
    texts += texts[:3] + [f"{t} end" for t in texts[3:6]] + ["a b c", "a b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    docs.where("doc_id = 7").selectExpr("'q' as item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "MIN_QUALITY", 0.0)
    # Workers are shared only by tasks with the same environment, so these are new ones.
    monkeypatch.setitem(spark.sparkContext.environment, "BILLFLOW_TEST_WORKERS", "corpus")
    assert 20 < corpus_pipeline.run(spark, str(tmp_path)).where("n_tokens > 0").count() < len(texts)

    def loaded(batches):
        yield from (batch for batch in batches if "pandas" in sys.modules)

    assert spark.range(0, 64, 1, 64).mapInArrow(loaded, "id long").count() == 0
