"""Every column of the corpus queries against plain Python over small tables.

All texts, names and numbers are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict

import pytest

from billflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, near copies, shared passages and lines, and personal data; pages; items."""
    rng = random.Random(11)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(300)] + ["x.y", "日本語", "don't", "½"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    personal = ["a.b@c-d.example.org", "x@y", "10.0.0.1", "1.2.3.999", "4111 1111 1111 1111", "4111111111111112", "+49 (170) 555-0100", "+1 2"]
    passage, base, question = text(70), text(150).split(), text(25)
    texts = [None, "", " \n\t", "One", "ONE", text(6000), passage, f"{passage} {passage}"]
    texts += [text(rng.randrange(3, 120)) for _ in range(30)]
    texts += [texts[9], texts[9].swapcase(), texts[10], f"a b {texts[11]}"]
    for _ in range(20):
        near = list(base)
        for _ in range(rng.randrange(0, 6)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [f"{text(9)}\n\t Shared LINE {BLANK}\n{passage} {text(4)}\nshared line\n\n{text(3)}" for _ in range(12)]
    texts += [f"{text(4)} {rng.choice(personal)}{rng.choice([' ', ',', 'é', ''])}{rng.choice(personal)} {text(3)}" for _ in range(40)]
    texts += [f"{text(5)} {re.sub('[a-z]+', lambda m: m.group().upper(), ' '.join(question.split()[k:k + 14]))}! {text(5)}"
              for k in range(8)]
    docs = {i * 7 % 1009: t for i, t in enumerate(texts)}
    pages = {i: t for i, t in enumerate([None, "", "é" * 499, "é" * 500, "é" * 500, "z" * 1000, "z" * 999, "z" * 999, "z" * 1000, "z" * 1000,
                                         "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40])}
    items = {"q1": question, "q10": "one", "q2": None, "q3": "?!", "q4": " ".join(question.split()[:10]), "q5": text(15)}
    folder = str(tmp_path_factory.mktemp("tables"))
    write = lambda rows, columns, name: spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    write([(i, t, "node", 1) for i, t in docs.items()], "doc_id long, text string, node string, size int", "documents")
    write([(i, f"http://h/{i}", t) for i, t in pages.items()], "page_id long, url string, html string", "pages")
    write(list(items.items()), "item_id string, text string", "benchmark")
    return folder, {i: t or "" for i, t in docs.items()}, {i: t or "" for i, t in pages.items()}, {i: t or "" for i, t in items.items()}


def check(df, expected):
    got = {row[0]: tuple(row[1:]) for row in df.collect()}
    assert df.count() == len(got) == len(expected)
    wrong = {key: (got.get(key), want) for key, want in expected.items() if got.get(key) != want}
    assert not wrong, list(wrong.items())[:3]


def test_exact_duplicate_groups(spark, tables):
    folder, docs, _, _ = tables
    groups = defaultdict(list)
    for i, text in docs.items():
        groups[lower(text)].append(i)
    check(queries.exact_duplicate_groups(spark, folder),
          {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids})


def test_archived_pages(spark, tables):
    folder, _, pages, _ = tables
    response = {text: i for i, text in sorted(pages.items()) if len(text.encode()) >= 1000}
    expected = {}
    for i, text in pages.items():
        keeper, data = response.get(text, i), text.encode()
        expected[i] = (len(data), hashlib.sha1(data).hexdigest(), *(("response", None) if keeper == i else ("revisit", keeper)))
    check(queries.archived_pages(spark, folder), expected)


def luhn(digits):
    doubled = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def test_personal_data(spark, tables):
    folder, docs, _, _ = tables
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    expected, base = {}, {}
    for i, text in docs.items():
        found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m.group())]
                 for kind, (pattern, valid) in kinds.items()}
        base[i] = [span for spans in found.values() for span in spans]
        expected[i] = (*map(len, found.values()), sha256(",".join(base[i])))
    result = queries.personal_data_spans(spark, folder)
    assert sum(n[0] > 0 for n in expected.values()) and sum(n[2] > 0 for n in expected.values())
    check(result.drop("spans"), expected)
    for row in result.select("doc_id", "spans").collect():
        assert [s for s in row.spans.split(",") if s and not s.startswith("term:")] == base[row.doc_id]


def test_near_duplicate_groups(spark, tables):
    folder, docs, _, _ = tables
    sets = {}
    for i, text in docs.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        changed = label != before
    check(queries.near_duplicate_groups(spark, folder), {i: (len(s), label[i]) for i, s in sets.items()})


def test_repeated_passage_removal(spark, tables):
    folder, docs, _, _ = tables
    words, first = {i: WORD.findall(t) for i, t in docs.items()}, {}
    windows = lambda w: [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
    for i in sorted(words):
        for window in windows(words[i]):
            first.setdefault(window, i)
    expected = {}
    for i, w in words.items():
        gone = {p for k, window in enumerate(windows(w)) if first[window] < i for p in range(k, k + 50)}
        expected[i] = (len(w), len(gone), sha256(" ".join(x for p, x in enumerate(w) if p not in gone)))
    assert sum(e[1] > 0 for e in expected.values()) > 10
    check(queries.repeated_passage_removal(spark, folder), expected)


def test_common_line_removal(spark, tables):
    folder, docs, _, _ = tables
    key = lambda line: lower(line.strip(BLANK))
    holders = Counter(k for text in docs.values() for k in {key(line) for line in text.split("\n")} if k)
    expected = {}
    for i, text in docs.items():
        lines = text.split("\n")
        kept = [line for line in lines if holders[key(line)] < 10]
        expected[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert sum(e[1] > 0 for e in expected.values()) >= 12
    check(queries.common_line_removal(spark, folder), expected)


@pytest.fixture(scope="module")
def encoded(tables):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return library, {i: library.encode(t, add_special_tokens=False).ids for i, t in tables[1].items()}


def test_bpe_round_trip(spark, tables, encoded):
    library, ids = encoded
    check(queries.bpe_round_trip(spark, tables[0]),
          {i: (len(t), hashlib.sha256(struct.pack(f"<{len(t)}I", *t)).hexdigest(), sha256(library.decode(t, skip_special_tokens=False)))
           for i, t in ids.items()})


def test_benchmark_contamination(spark, tables):
    folder, docs, _, items = tables
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in items.items():
        words = words_of(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(item)
    expected = {}
    for i, text in docs.items():
        words, hit, found = words_of(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        expected[i] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    assert sum(e[4] for e in expected.values()) >= 8
    check(queries.benchmark_contamination(spark, folder), expected)
