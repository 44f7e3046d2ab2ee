"""The n-gram model against counting in plain dictionaries.  All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from vitrine.llm import hash_arrays, ngram_model, queries
from vitrine.llm.hash_arrays import HashArray, shard_of, write_shard
from vitrine.llm.ngram_model import Words, discounts, score_texts, train

ODD = [None, "", " \t\n", "x", "É é", "a\0b \0", "A  a\va", "💡" * 50, "ab " * 3000, "z" * 70_000]


def texts(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    return ODD + [" ".join(rng.choices("abcdefghij", [2**-i for i in range(10)], k=rng.randrange(30))) for _ in range(count)]


def tokens(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    return [w for w in lower.split(" ") if w] + ["</end>"]


class Plain:
    """The same model by its textbook definition."""

    def __init__(self, corpus, order):
        self.order, self.count = order, [Counter() for _ in range(order + 1)]
        for text in corpus:
            words = ["<begin>"] * (order - 1) + tokens(text)
            for i in range(order - 1, len(words)):
                self.count[order][tuple(words[i - order + 1 : i + 1])] += 1
        for n in range(order - 1, 0, -1):
            for gram, count in self.count[n + 1].items():
                self.count[n][gram[1:]] += count if gram[1] == "<begin>" else 1
        self.taken = [None] + [discounts(np.array([sum(c == n for c in x.values()) for n in (1, 2, 3, 4)])) for x in self.count[1:]]
        self.after = [defaultdict(list) for _ in range(order + 1)]
        for n in range(1, order + 1):
            for gram, count in self.count[n].items():
                self.after[n][gram[:-1]].append(count)
        self.words = {w for text in corpus for w in tokens(text)}

    def likely(self, gram):
        n = len(gram)
        if not n:
            return 1 / (len(self.words) + 1)
        followers, lower = self.after[n][gram[:-1]], self.likely(gram[1:])
        if not followers:
            return lower
        taken = [0, *self.taken[n]]
        count = self.count[n][gram]
        return (count - taken[min(count, 3)] + lower * sum(taken[min(c, 3)] for c in followers)) / sum(followers)

    def score(self, text):
        words = ["<begin>"] * (self.order - 1) + tokens(text)
        return sum(math.log10(self.likely(tuple(words[i - self.order + 1 : i + 1]))) for i in range(self.order - 1, len(words)))


@pytest.mark.parametrize("order, shard_bytes", [(1, 1 << 20), (2, 10_000), (3, 10_000)])
def test_scores_equal_the_definition(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(ngram_model, "SLICE", 501)
    corpus, new = texts(200, 1), texts(60, 2) + ["a new word", "a b new c"]
    docs = spark.createDataFrame([(t,) for t in corpus], "text string").repartition(4)
    model, plain = train(docs, order=order, shard_bytes=shard_bytes), Plain(corpus, order)
    counts = Counter(w for t in corpus for w in tokens(t))
    assert model.tokens == counts.total() and len(model.vocabulary) == len(counts)
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(new)], "doc_id int, text string, lm int")
    for r in score_texts(table, model).collect():
        words = tokens(new[r["doc_id"]])
        assert (r["lm"]["tokens"], r["lm"]["known"]) == (len(words), sum(w in counts for w in words))
        assert r["lm"]["score"] == pytest.approx(plain.score(new[r["doc_id"]]), rel=1e-9)
        base = sum(math.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in words)
        assert r["lm"]["base"] == pytest.approx(base, rel=1e-9)
        assert r["lm"]["perplexity"] == pytest.approx(10 ** (-r["lm"]["score"] / len(words)), rel=1e-9)


def test_probabilities_after_a_context_add_up_to_one(spark):
    model = train(spark.createDataFrame([(t,) for t in texts(100, 3)], "text string"), order=3)
    size = len(model.vocabulary)
    for context in ([size, size], [size, 3], [1, 2], [size + 1, 0]):
        # Every word of the vocabulary, and one for all others.
        likely = [model.probabilities(np.array([*context, w]))[2] for w in [*range(size), size + 1]]
        assert sum(likely) == pytest.approx(1)


def test_no_training_texts(spark):
    empty = spark.createDataFrame([], "text string")
    model = train(empty)
    assert score_texts(empty, model).count() == 0
    found = score_texts(spark.createDataFrame([("a b",)], "text string"), model).first()["lm"]
    assert (found["tokens"], found["known"], found["score"], found["base"]) == (3, 0, 0, 0)


def test_word_hashes_do_not_depend_on_place_or_chunk(monkeypatch):
    words = [f"w{i}" for i in range(3000)] + ["x" * 300, "ab", "ba", "é"]
    monkeypatch.setattr(ngram_model, "_CHUNK", 64)
    small, _ = Words().tokens([" ".join(words).encode(), b"", b"ab ba"])
    monkeypatch.setattr(ngram_model, "_CHUNK", 1 << 20)
    large, lengths = Words().tokens([b"\n \n".join(w.encode() for w in words), b"", b"ab ba"])
    assert (small == large).all() and lengths.tolist() == [len(words) + 1, 1, 3]
    assert len(np.unique(small)) == len(words) + 1


def test_arrays_find_what_they_hold(scratch):
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(0, 2**64, 5000, np.uint64))
    shards = [write_shard(f"{scratch}/arrays", n, part := keys[shard_of(keys, 7) == n], [part % np.uint64(1000)]) for n in range(7)]
    asked = np.concatenate([keys[::3], rng.integers(0, 2**64, 99, np.uint64)])
    places, (values,) = HashArray(shards).find(asked)
    known = len(keys[::3])
    assert (keys[places[:known]] == asked[:known]).all() and (values[:known] == asked[:known] % 1000).all()
    assert (places[known:] == -1).all() and (values[known:] == 0).all()


def test_files_of_other_stores_are_copied_once(scratch, monkeypatch):
    monkeypatch.setattr(hash_arrays.tempfile, "gettempdir", lambda: scratch)
    with open(f"{scratch}/far-file", "w") as out:
        out.write("content")
    store = fs.SubTreeFileSystem(scratch, fs.LocalFileSystem())
    store.create_dir("store")
    store.copy_file("far-file", "store/near-file")
    path = hash_arrays.fetched(store, "store/near-file")
    assert open(path).read() == "content" and hash_arrays.fetched(store, "store/near-file") == path


def test_model_knows_held_out_texts_better_than_word_counts(spark, scratch):
    chain = {a: random.Random(a).choices("abcdefghijklmnop", k=2) for a in "abcdefghijklmnop"}
    rng, docs = random.Random(8), []
    for i in range(400):
        words = [rng.choice("abcdefghijklmnop")]
        while len(words) < 40:
            words.append(rng.choice(chain[words[-1]]))
        docs.append((i, " ".join(words)))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/scored/documents.parquet")
    found = queries.language_model_scores(spark, f"{scratch}/scored")
    row = found.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*"), F.min("n_known"), F.max("train_tokens")).first()
    assert row[0] > 0.7 * row[1] and row[2] > 40 and row[3] == 41 and row[4] == 41 * (400 - row[2])
