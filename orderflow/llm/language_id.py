"""Identify languages with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public
vocabulary.  A word's probability in a language is the sum over all ways to
cut it into pieces, found by a forward pass; a text's is the product over
its words.  The probabilities are fitted by expectation maximisation on a
bounded sample of labelled texts; every text is then scored whole.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts of each language that the fit reads, on average, and its rounds.
SAMPLE_TEXTS = 1000
ROUNDS = 3
#: Longest piece used, in characters; characters and letters of distinct words scored at once; distinct words whose scores a task keeps.
LONGEST = 12
SLICE_CHARS = 500_000
SLICE_LETTERS = 500_000
KEPT_WORDS = 250_000
#: Probability of a letter that no piece covers.
UNKNOWN = 1e-7
#: A word; of a longer run of letters each hundred count as one.
_LETTERS = re.compile(r"[^\W\d_]{1,100}")
_START = "▁"


def read_pieces(vocabulary: str) -> list[str]:
    """The vocabulary file's pieces of lower-case letters, with or without the sign of a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(k) for k in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST and p == p.lower() and _LETTERS.fullmatch(p.removeprefix(_START) or "a"))


def words_of(text: str | None) -> list[str]:
    """The text's words in lower case; runs of numerals such as fractions and circled digits are none."""
    return [w for w in _LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


class Pieces:
    """A vocabulary that finds all pieces in words of one length at a time."""

    def __init__(self, pieces: list[str]):
        self.index = {p: k for k, p in enumerate(pieces)}
        self.size = len(pieces)

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[list[np.ndarray | None]]]]:
        """Positions of the words of each length, and for each end and piece length the pieces' numbers.

        The number ``size`` stands for a letter without a piece, ``size + 1`` for no piece.
        """
        lengths = np.array([len(w) for w in words])
        for n in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == n)
            own = [_START + words[k] for k in at.tolist()]
            get, found = self.index.get, []
            for end in range(1, n + 2):
                row: list[np.ndarray | None] = []
                for size in range(1, min(LONGEST, end) + 1):
                    none = self.size + (size > 1)
                    ids = np.fromiter((get(w[end - size : end], none) for w in own), np.int32, len(own))
                    row.append(ids if size == 1 or (ids <= self.size).any() else None)
                found.append(row)
            yield at, found


def forward(found: list[list[np.ndarray | None]], chances: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For sums over all segmentations: each position's sum divided by the one before, and the last's logarithm.

    ``chances`` has a row for each piece (and the two special numbers) and a
    column for each language.  Ratios don't underflow, however long the word.
    """
    shape = len(found[0][0]), chances.shape[1]
    scales, total = [np.ones(shape)], np.zeros(shape)
    for row in found:
        here, shrink = np.zeros(shape), np.ones(shape)
        for size, ids in enumerate(row, 1):
            if ids is not None:
                here += shrink * chances[ids]
            if size < len(row):
                shrink = shrink / scales[-size]
        scales.append(here)
        total += np.log(here)
    return scales, total


def score_words(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), chances.shape[1]))
    ends, start = np.cumsum([len(w) for w in words]), 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_LETTERS)))
        for at, found in pieces.by_length(words[start:stop]):
            out[start + at] = forward(found, chances)[1]
        start = stop
    return out


def fit_language(words: list[str], counts: np.ndarray, pieces: Pieces, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of one language from its words, by expectation maximisation."""
    chances = np.append(np.full(pieces.size, 1 / max(1, pieces.size)), [UNKNOWN, 0.0])
    groups = [(counts[at].astype(float), found) for at, found in pieces.by_length(words)]
    for _ in range(rounds):
        seen = np.full(pieces.size + 2, 0.01)
        for weight, found in groups:
            scales, _ = forward(found, chances[:, None])
            scales = [s[:, 0] for s in scales]
            # after[e]: the scaled chance of all that follows position e; a piece's share is what passes through it.
            n = len(found)
            after = [None] * n + [np.ones(len(weight))]
            for start in range(n - 1, -1, -1):
                after[start], span = np.zeros(len(weight)), np.ones(len(weight))
                for end in range(start + 1, min(n, start + LONGEST) + 1):
                    span = span * scales[end]
                    ids = found[end - 1][end - start - 1]
                    if ids is not None:
                        share = chances[ids] / span * after[end]
                        after[start] += share
                        np.add.at(seen, ids, weight * share)
        seen = seen[: pieces.size]
        chances = np.append(seen / seen.sum(), [UNKNOWN, 0.0])
    return chances


class LanguageModel:
    """Languages with their piece probabilities; picklable, and bounded by vocabulary and languages."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances

    def scorer(self):
        """A function from texts to (language, confidence) pairs that remembers word scores."""
        pieces, known = Pieces(self.pieces), {}
        scores = np.zeros((0, len(self.languages)))

        def score(texts: list[str | None]) -> list[tuple[str, float]]:
            nonlocal scores
            split = [words_of(t) for t in texts]
            if len(known) > KEPT_WORDS:
                known.clear()
                scores = scores[:0]
            new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.concatenate((scores, score_words(new, pieces, self.chances)))
            out = []
            for words in split:
                if not words or not self.languages:
                    out.append(("und", 0.0))
                    continue
                total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(np.argmax(total))
                out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
            return out

        return score


def fit(docs: DataFrame, vocabulary: str | None = None, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from the rows with a language: about ``sample_texts`` distinct texts of each, chosen by a hash of the text.

    ``vocabulary`` is a SentencePiece model file, by default the 32k one in
    the folder that TOKENIZER_DIR names.  Without labelled rows the model
    knows no language and calls every text ``und``.
    """
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("words"))
    # Copies count once, or a language of few texts with many copies could be left out.
    sizes = labelled.select("lang", F.xxhash64("words").alias("hash")).distinct().groupBy("lang").count()
    share = F.lit(float(sample_texts)) / F.col("count")
    sample = labelled.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("words"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "words").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((lang_, w) for lang_, t in zip(batch["lang"], batch["words"], strict=True) for w in words_of(t))
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "word", "n"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")
        chances = fit_language(group["word"].tolist(), group["n"].to_numpy(), Pieces(pieces))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chances": [chances.tolist()]})

    counted = sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    learned = sorted(counted.groupBy("lang").applyInPandas(learn, "lang string, chances array<double>").collect())
    chances = np.array([r.chances for r in learned]).T if learned else np.zeros((len(pieces) + 2, 0))
    return LanguageModel([r.lang for r in learned], pieces, chances)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of those names.

    ``score`` is the language's share of the text's probability, if each
    language was as likely before.  A null text or one without a letter is
    ``und`` with score 0.  Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("lang_pred", "score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    place = [f.name for f in kept].index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            sizes = np.cumsum(np.array(pc.binary_length(batch.column(place)).fill_null(0), np.int64))
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARS, "right")))
                part = batch.slice(at, to - at)
                said = score(part.column(place).to_pylist())
                made = [pa.array([x[0] for x in said], pa.string()), pa.array([x[1] for x in said], pa.float64())]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], schema.names)
                at = to

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(predict, schema)
