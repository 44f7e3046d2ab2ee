"""Values of the corpus queries against plain Python, on documents made up for the tests.

All names, numbers and addresses in here are invented.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.test_operators import ODD, prose
from vitrine.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SNIPPETS = [
    "write to ana.b+c@mail.example.org.", "x@y", "a@b.c@d.e", "10.0.0.255", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111",
    "4111 1111 1111 1112", "0" * 19, "12 " * 30, "+55 (11) 91234-5678", "+1 2", "+49 30 1234567 +49 30 7654321", "é+4930123456é",
    "CC-BY, cc by", "GNU General\nPublic License", "all rights reserved. All Rights Reserved", "cc by by", "general public", "ıcc by",
]


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A folder with made-up documents and benchmark items, and both as dictionaries by id."""
    rng = random.Random(11)
    items = {f"q{n}": prose(900 + n, size) for n, size in enumerate([1, 5, 12, 13, 14, 40])} | {"none": " ... ", "null": None, "q3b": prose(903, 13)}
    passages = [prose(800 + n, 15) for n in range(4)]
    texts = list(ODD)
    for n in range(60):
        parts = [prose(n, rng.randrange(1, 80)), *rng.choices(SNIPPETS, k=3), *rng.choices(passages, k=rng.randrange(3))]
        if n % 3 == 0:
            parts.append((rng.choice(list(items.values())) or "").upper())
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    texts += texts[12:15]
    documents = {7 * n + 3: text for n, text in enumerate(texts)}
    folder = f"{scratch}/query-values"
    rows = [(i, t, "xx", f"s{i % 4}" if i % 5 else None) for i, t in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, documents, items


def compare(found, expected: dict[int, tuple], columns: list[str]) -> None:
    got = {row["doc_id"]: tuple(row[c] for c in columns) for row in found.select("doc_id", *columns).collect()}
    assert got.keys() == expected.keys()
    assert {i: (got[i], expected[i]) for i in got if got[i] != expected[i]} == {}


def test_benchmark_overlap(spark, corpus):
    folder, documents, items = corpus
    expected = {}
    for doc, text in documents.items():
        words, hit, found = words_of(text), set(), set()
        for name, item in items.items():
            wanted = words_of(item)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for start in range(len(words) - size + 1):
                if tuple(words[start : start + size]) in windows:
                    hit |= set(range(start, start + size))
                    found.add(name)
        contaminated = bool(hit) and 20 * len(hit) >= len(words)
        expected[doc] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), contaminated)
    assert {True, False} == {e[4] for e in expected.values()}
    compare(queries.benchmark_overlap(spark, folder), expected, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_license_phrases(spark, corpus):
    folder, documents, _ = corpus
    expected = {}
    for doc, text in documents.items():
        words = words_of(text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected[doc] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert any(e[1] > 1 for e in expected.values())
    compare(queries.license_notices(spark, folder), expected, ["n_words", "n_base", "first_word", "last_word", "base_labels"])


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_patterns(spark, corpus):
    folder, documents, _ = corpus
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    expected = {}
    for doc, text in documents.items():
        spans = {k: [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if holds(m[0])] for k, (pattern, holds) in kinds.items()}
        joined = ",".join(f"{k}:{start}:{end}" for k in kinds for start, end in spans[k])
        expected[doc] = (*map(len, spans.values()), digest(joined))
    assert all(any(e[k] for e in expected.values()) for k in range(4))
    compare(queries.personal_spans(spark, folder), expected, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"])


def test_texts_without_repeats(spark, corpus):
    folder, documents, _ = corpus
    seen, expected = set(), {}
    for doc in sorted(documents):
        raw = (documents[doc] or "").encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        covered = bytearray(len(raw))
        for i, string in enumerate(strings):
            if string in seen:
                covered[i : i + 50] = b"\1" * 50
        seen |= set(strings)
        kept = bytes(b for b, gone in zip(raw, covered, strict=True) if not gone)
        expected[doc] = (len(raw), sum(covered), len(re.findall(b"\1+", bytes(covered))), digest(kept))
    assert any(e[2] > 1 for e in expected.values())
    compare(queries.without_repeats(spark, folder), expected, ["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def test_targets_of_sources(spark, corpus):
    folder, documents, _ = corpus
    sizes = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in documents.items()}
    source_of = {doc: f"s{doc % 4}" if doc % 5 else None for doc in documents}
    sources = sorted(set(source_of.values()), key=lambda s: (s is None, s or ""))
    held = {s: sum(sizes[d] for d in documents if source_of[d] == s) for s in sources}
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sources)}
    target, full = {}, set()
    while True:
        rest = sum(held.values()) - sum(3 * held[s] for s in full)
        free = sum(weights[s] for s in sources if s not in full)
        target = {s: 3 * held[s] if s in full else rest * weights[s] / free for s in sources}
        above = {s for s in sources if target[s] > 3 * held[s]}
        if not above:
            break
        full |= above
    found = queries.source_mix(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in found} == {d: (sizes[d], held[source_of[d]]) for d in documents}
    assert all(r["target"] == pytest.approx(target[source_of[r["doc_id"]]]) and r["taken"] <= 3 * r["size"] for r in found)
