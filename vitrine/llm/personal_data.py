"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

Patterns find what has a fixed form.  The field labels every token that holds a digit or an ``@``.
Its potentials tie a label to the token's features, to the label of the token next to it, and,
through skip edges to a node that all occurrences of a token share, to the labels of the same token
elsewhere in the document.  Loopy message passing lets a clear occurrence label unclear ones, however
many there are, so a number is treated alike wherever it stands.
Tokens without digits are always "other" and cut the chain.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import sampled, text_function

KINDS = ("email", "ip", "card", "phone")
# "secret" has no exact pattern of its own; it is learned from values assigned to telling names.
LABELS = ("other", *KINDS, "secret")
# Documents the field is trained on, and how likely a label must be for a span.
TRAINING_ROWS = 20000
LIKELY = 0.9
# Message passing ends when no message changes by more; every so many rounds its steps are halved, so
# messages that swing settle too.
SETTLED = 1e-3
HALVING = 20

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_SECRET = re.compile(
    r"(?i)\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{8,})"
)
_TRIM = "\"'.,;:!?()[]{}<>|#$%&*"


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of emails, IP addresses, payment cards and phone numbers, by kind, then
    start; leftmost matches that do not overlap within a kind."""
    found = []
    if not _TELLING.search(text):
        return found
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Token:
    start: int
    end: int
    label: int
    features: list[str]
    core: str
    follows: bool


def tokens(text: str, spans: list[tuple[str, int, int]]) -> list[Token]:
    """The tokens with a digit or ``@``; ``label`` is that of a pattern or a telling name, else 0."""
    known = [(start, end, LABELS.index(kind)) for kind, start, end in spans]
    known += [(*m.span(1), LABELS.index("secret")) for m in _SECRET.finditer(text)] if known or "=" in text or ":" in text else []
    known.sort()
    out: list[Token] = []
    at = 0
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while start < end - 1 and text[start] in _TRIM:
            start += 1
        while end > start + 1 and text[end - 1] in _TRIM:
            end -= 1
        while at < len(known) and known[at][1] <= start:
            at += 1
        label = next((k for s, e, k in known[at : at + 4] if s < end and e > start), 0)
        body = text[start : min(end, start + 200)]
        digits = _digits(body)
        letters = sum(map(str.isalpha, body))
        marks = "".join(sorted({c for c in body if not c.isalnum()}))[:6]
        before = text[max(0, match.start() - 40) : match.start()].split()[-2:]
        features = [
            "any", f"digits {min(len(digits), 24)}", f"letters {min(letters, 12)}", f"marks {marks}",
            f"form {bool(letters)} {marks} {min(len(digits), 24)}", *(f"before {w.lower()}" for w in before),
        ]
        if 16 <= len(digits) <= 19 and not letters:
            features.append(f"checksum {luhn(digits)}")
        if body.count(".") == 3 and len(digits) + 3 == len(body):
            features.append(f"octets {_octets(body) if all(body.split('.')) else False}")
        follows = bool(out) and not text[out[-1].end : start].strip(_TRIM + " ")
        out.append(Token(start, end, label, features, body.lower(), follows))
    return out


@dataclass
class Field:
    """Weights of features per label, and potentials of neighbouring and of repeated tokens."""

    features: dict[str, int]
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @cached_property
    def half_skip(self) -> np.ndarray:
        """Potentials between a token and the node its occurrences share: the root of ``skip``, so
        that the way from one occurrence to another weighs as much as a direct edge."""
        values, vectors = np.linalg.eigh(np.exp(self.skip))
        return np.log(np.maximum(vectors * np.sqrt(np.maximum(values, 0)) @ vectors.T, 1e-4))

    def beliefs(self, found: list[Token]) -> np.ndarray:
        """Label probabilities of a document's tokens after loopy message passing.

        Clear occurrences of a token decide what its shared node tells the others.  If there are
        none, the others look alike, so together they count as one.
        """
        places: dict[str, list[int]] = {}
        for i, token in enumerate(found):
            places.setdefault(token.core, []).append(i)
        repeated = [p for p in places.values() if len(p) > 1]
        node = np.zeros((len(found) + len(repeated), len(LABELS)))
        for i, token in enumerate(found):
            rows = [self.features[f] for f in token.features if f in self.features]
            node[i] = self.weights[rows].sum(axis=0)
            if token.label:  # a pattern or a telling name is evidence that passes on
                node[i, token.label] += 8
        edges = [(i - 1, i, 0) for i, t in enumerate(found) if t.follows]
        weight = [1.0] * len(edges)
        for shared, occurrences in enumerate(repeated, len(found)):
            unclear = sum(not found[i].label for i in occurrences)
            edges += [(i, shared, 1) for i in occurrences]
            weight += [float(found[i].label > 0) if unclear < len(occurrences) else 1 / unclear for i in occurrences]
        if edges:
            a, b, kind = np.array(edges).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            potentials = np.stack([self.chain, self.half_skip])[kind]
            potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(edges))
            share = np.concatenate([weight, np.ones(len(edges))])[:, None]
            messages = np.zeros((len(source), len(LABELS)))
            change, rounds = np.inf, 0
            while change > SETTLED:
                total = node.copy()
                np.add.at(total, target, share * messages)
                sent = (total[source] - (share * messages)[back])[:, :, None] + potentials
                top = sent.max(axis=1, keepdims=True)
                new = top[:, 0] + np.log(np.exp(sent - top).sum(axis=1))
                new -= new.max(axis=1, keepdims=True)
                step = (new - messages) / 2 ** (rounds // HALVING)
                messages += step
                change, rounds = np.abs(step).max(), rounds + 1
            np.add.at(node, target, share * messages)
        node = node[: len(found)]
        likely = np.exp(node - node.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def _agreement(pairs: Counter, prior: float) -> np.ndarray:
    """Log ratio of how often labels meet to how often they would by chance, with ``prior`` pairs
    of each equal labels assumed."""
    counts = np.full((len(LABELS),) * 2, 0.5) + np.eye(len(LABELS)) * prior
    for (a, b), n in pairs.items():
        counts[a, b] += n
        counts[b, a] += n
    share = counts / counts.sum()
    return np.clip(np.log(share / np.outer(share.sum(1), share.sum(0))), -4, 4)


def fit(examples: Counter, chain: Counter, skip: Counter, steps: int = 300) -> Field:
    """A field trained in pieces: a softmax regression of labels on features (``examples`` counts
    equal tokens), and potentials from the labels of neighbouring and of repeated tokens."""
    often: Counter = Counter()
    for (_, names), n in examples.items():
        often.update(dict.fromkeys(names, n))
    features = {f: i for i, f in enumerate(sorted(f for f, n in often.items() if n >= 5))}
    rows = [(label, [features[f] for f in names if f in features], n) for (label, names), n in sorted(examples.items())]
    index = np.array([i for i, (_, ids, _) in enumerate(rows) for _ in ids], np.int64)
    column = np.array([f for _, ids, _ in rows for f in ids], np.int64)
    weights = np.zeros((len(features), len(LABELS)))
    if rows:
        truth = np.eye(len(LABELS))[[label for label, _, _ in rows]]
        count = np.array([n for _, _, n in rows], float)[:, None]
        squares = np.full_like(weights, 1e-8)
        for _ in range(steps):
            score = np.zeros_like(truth)
            np.add.at(score, index, weights[column])
            likely = np.exp(score - score.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            gradient = -1e-2 * weights
            np.add.at(gradient, column, (count * (truth - likely))[index])
            squares += gradient**2
            weights += 0.5 * gradient / np.sqrt(squares)
    return Field(features, weights, _agreement(chain, 2), _agreement(skip, 200))


_EXAMPLES = "struct<tokens: array<struct<label: int, features: array<string>>>, chain: array<int>, skip: array<int>>"
_ARROW_EXAMPLES = pa.struct(
    [
        ("tokens", pa.list_(pa.struct([("label", pa.int32()), ("features", pa.list_(pa.string()))]))),
        ("chain", pa.list_(pa.int32())),
        ("skip", pa.list_(pa.int32())),
    ]
)


def _examples(texts: list[bytes]) -> list[dict]:
    out = []
    for raw in texts:
        text = raw.decode("utf-8", "replace")
        found = tokens(text, patterns(text)) if _TELLING.search(text) else []
        last: dict[str, int] = {}
        skip = []
        for token in found:
            if token.core in last:
                skip.append(last[token.core] * len(LABELS) + token.label)
            last[token.core] = token.label
        chain = [a.label * len(LABELS) + b.label for a, b in zip(found, found[1:], strict=False) if b.follows]
        out.append({"tokens": [{"label": t.label, "features": t.features} for t in found], "chain": chain, "skip": skip})
    return out


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> Field:
    """A field from about ``rows`` documents chosen by a hash of ``key``.

    The patterns and telling names label the tokens; no other labels are needed.  Equal tokens are
    counted before they reach the driver.
    """
    found = sampled(documents, key, rows).select(text_function(_examples, _EXAMPLES, _ARROW_EXAMPLES)(F.col(text)).alias("x"))
    found = found.select("x.*").checkpoint()
    counts = found.select(F.inline("tokens")).groupBy("label", "features").count().collect()
    pairs = {
        name: Counter({divmod(r["pair"], len(LABELS)): r["count"] for r in
                       found.select(F.explode(name).alias("pair")).groupBy("pair").count().collect()})
        for name in ("chain", "skip")
    }
    return fit(Counter({(r["label"], tuple(r["features"])): r["count"] for r in counts}), pairs["chain"], pairs["skip"])


def find_spans(text: str, field: Field, likely: float = LIKELY) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(spans of the patterns, spans the field adds outside of them)."""
    base = patterns(text)
    found = tokens(text, base) if _TELLING.search(text) else []
    taken = sorted((start, end) for _, start, end in base)
    added: list[tuple[str, int, int]] = []
    if found:
        beliefs = field.beliefs(found)
        at, last = 0, -1
        for i, (token, belief) in enumerate(zip(found, beliefs, strict=True)):
            while at < len(taken) and taken[at][1] <= token.start:
                at += 1
            label = int(belief.argmax())
            if not label or belief[label] < likely or any(s < token.end and e > token.start for s, e in taken[at : at + 4]):
                continue
            if token.follows and last == i - 1 and added[-1][0] == LABELS[label]:
                added[-1] = (LABELS[label], added[-1][1], token.end)
            else:
                added.append((LABELS[label], token.start, token.end))
            last = i
    return base, added


_SPANS = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])
)


def find_personal_data(documents: DataFrame, field: Field, text: str = "text", output: str = "personal") -> DataFrame:
    """``documents`` with a column ``output``: spans (kind, start, end, pattern) in code points, end
    exclusive, by kind as in ``LABELS``, then start.  ``pattern`` tells exact matches from spans
    that the field adds.  Null and empty texts have none.  A column named ``output`` is replaced."""

    def find(texts: list[bytes]) -> list[list[dict]]:
        out = []
        for raw in texts:
            base, added = find_spans(raw.decode("utf-8", "replace"), field)
            spans = sorted([(LABELS.index(k), s, e, True) for k, s, e in base] + [(LABELS.index(k), s, e, False) for k, s, e in added])
            out.append([{"kind": LABELS[k], "start": s, "end": e, "pattern": p} for k, s, e, p in spans])
        return out

    return documents.withColumn(output, text_function(find, _SPANS, _ARROW_SPANS)(F.col(text)))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first
    gives the name and all are removed."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(documents: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``documents`` with all spans of personal data in ``text`` replaced by ``[kind]``; null stays null."""

    def masked(texts: list[bytes]) -> list[str]:
        found = (raw.decode("utf-8", "replace") for raw in texts)
        return [mask(value, [s for spans in find_spans(value, field) for s in spans]) for value in found]

    column = text_function(masked, "string", pa.string())(F.col(text))
    return documents.withColumn(text, F.when(F.col(text).isNotNull(), column))
