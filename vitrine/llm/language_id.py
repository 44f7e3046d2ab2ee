"""Language identification with error-correcting output codes.

Each language has a codeword.  One binary classifier per bit, on hashed letter n-grams of the whole
text, predicts that bit; the text gets the language whose codeword loses least against the
predicted margins.  In that sum a bit counts by how reliably its classifier told the language in
training (loss-weighted decoding), so a few wrong bits are corrected.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import sampled, text_function

UNKNOWN = "und"
# Labelled texts a model is fitted on, over all languages.
TRAINING_ROWS = 3000
BUCKETS = 1 << 12
# Below this score the best language is hardly ahead of the next: the text counts as ambiguous.
CLEAR = 0.6

# Letters and, as regular expressions have it, signs such as the digit in a circle.
_LETTER_LIKE = re.compile(r"[^\W\d_]")
_LETTERS_ONLY = bytes.maketrans(
    bytes(c for c in range(128) if not chr(c).isalpha()), b" " * sum(not chr(c).isalpha() for c in range(128))
)


def profile(text: bytes) -> np.ndarray | None:
    """Hashed counts of 1 to 3 byte sequences in the text's words, scaled to length 1; None if the
    text has no letter."""
    string = text.decode("utf-8", "replace")
    if not any(found[0].isalpha() for found in _LETTER_LIKE.finditer(string)):
        return None
    words = b" ".join(string.lower().encode().translate(_LETTERS_ONLY).split())
    letters = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    pairs = letters[:-1] << 8 | letters[1:]
    triples = pairs[:-1] << 8 | letters[2:]
    counts = np.bincount(letters[1:-1] & 255, minlength=BUCKETS)
    for grams in (pairs, triples):
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    scaled = np.sqrt(counts, dtype=np.float32)
    return scaled / np.linalg.norm(scaled)


def codewords(languages: int) -> np.ndarray:
    """A codeword of +1 and -1 for each language (row).

    Up to 5 languages have every way to part them in two; more have about 12 bits per doubling,
    from the random code (fixed seed, 50 tries) whose closest codewords are farthest apart.
    """
    if languages <= 5:
        bits = [c for c in product((1, -1), repeat=languages) if c[:1] == (1,) and -1 in c]
        return np.array(bits, np.float32).reshape(len(bits), languages).T
    random, size = np.random.default_rng(7), int(12 * np.ceil(np.log2(languages)))
    codes = [random.choice(np.array([-1, 1], np.float32), (languages, size)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - np.eye(languages) * size * 2))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliance: np.ndarray

    def decode(self, profiles: np.ndarray) -> np.ndarray:
        """The probability of each language (column) for each profile (row)."""
        margins = profiles @ self.weights + self.bias
        loss = np.logaddexp(0, -self.codes[None] * margins[:, None])
        total = -(loss * self.reliance[None]).sum(axis=2)
        likely = np.exp(total - total.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def fit(profiles: np.ndarray, labels: list[str], steps: int = 150, ridge: float = 1e-5) -> LanguageModel:
    """Logistic regressions for all bits at once, by accelerated gradient descent; every language
    has the same total weight."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    row = np.array([languages.index(x) for x in labels], np.int64)
    bits = codes[row]
    share = 1 / (np.bincount(row)[row] * len(languages)) if len(row) else row
    weights, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    ahead, before = weights, weights
    for step in range(steps):
        pull = (bits / (1 + np.exp(bits * (profiles @ ahead + bias))) * share[:, None]).astype(np.float32)
        weights = ahead + np.float32(8) * (profiles.T @ pull - np.float32(ridge) * ahead)
        bias = bias + pull.sum(axis=0)
        ahead, before = weights + np.float32(step / (step + 3)) * (weights - before), weights
    right = bits * (profiles @ weights + bias) > 0
    reliance = np.array([right[row == i].mean(axis=0) for i in range(len(languages))]).reshape(codes.shape)
    reliance *= codes.shape[1] / np.maximum(reliance.sum(axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, codes, weights.astype(np.float32), bias, reliance)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from about ``rows`` rows of ``labelled``, chosen by a hash of ``key``, with a
    language and a letter in the text; all languages have an equal share.  Of rows with the same ``key`` one counts, so what reaches
    the driver stays bounded however often a row repeats."""
    packed = text_function(
        lambda texts: [None if p is None else zlib.compress(p.astype(np.float16).tobytes(), 1) for p in map(profile, texts)],
        "binary", pa.binary(),
    )
    sample = sampled(labelled.where(F.col(lang).isNotNull()), key, rows, by=lang)
    profiled = sample.select(F.col(key), F.col(lang).alias("lang"), packed(F.col(text)).alias("profile"))
    one = F.min(F.struct("lang", "profile")).alias("one")
    found = profiled.where("profile is not null").groupBy(key).agg(one).select(key, "one.*").collect()
    found.sort(key=lambda r: r[key])
    profiles = np.empty((len(found), BUCKETS), np.float32)
    for i, r in enumerate(found):
        profiles[i] = np.frombuffer(zlib.decompress(r["profile"]), np.float16)
    return fit(profiles, [r["lang"] for r in found])


_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_()), ("letters", pa.bool_())])


def _identifier(model: LanguageModel, clear: float):
    def identify(texts: list[bytes]) -> list[dict]:
        out = [{"lang": UNKNOWN, "score": 0.0, "ambiguous": True, "letters": False} for _ in texts]
        for begin in range(0, len(texts), 512):
            found = {i: p for i, t in enumerate(texts[begin : begin + 512], begin) if (p := profile(t)) is not None}
            for i in found:
                out[i]["letters"] = True
            if found and model.languages:
                likely = model.decode(np.stack(list(found.values())))
                for i, row in zip(found, likely, strict=True):
                    best = int(row.argmax())
                    score = float(row[best])
                    out[i] |= {"lang": model.languages[best], "score": score, "ambiguous": score < clear}
        return out

    return identify


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text", output: str = "language", clear: float = CLEAR
) -> DataFrame:
    """``documents`` with a column ``output``: a struct of ``lang``, ``score`` (0 to 1),
    ``ambiguous`` (score below ``clear``) and ``letters`` (whether the text has any).

    Null texts and texts without a letter are ``und`` with score 0, as is everything under a model
    that has seen no language; ``letters`` tells the two apart.  A column named ``output`` is replaced.
    """
    column = text_function(_identifier(model, clear), "struct<lang: string, score: double, ambiguous: boolean, letters: boolean>", _ARROW)
    return documents.withColumn(output, column(F.col(text)))
