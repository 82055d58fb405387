"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters in its words. The models
share sorted arrays of n-gram hashes, with one column of log-probabilities per language. A
text gets the language with the lowest cross-entropy per character. It is rejected if even
that lies far above what labelled texts of the language and of its length have.

Words recur, so a batch's distinct words are scored once and their scores summed per text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .batches import map_texts
from .perfect_hash import mix
from .pieces import distinct_pieces, space_cuts

ORDER = 4
UNDETERMINED = "und"

#: The labelled sample: documents per language, and the longest text that is taken for it.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 20_000

#: Parts in which each language's documents are picked first.
SAMPLE_PARTS = 64

#: Bytes of text that are scored at once: each character takes some hundred bytes meanwhile.
SCORED_BYTES = 1 << 20

#: How many standard deviations above its expected cross-entropy a text is rejected.
REJECT_DEVIATIONS = 10.0

#: The least excess in nats per character for that. Texts that mix learned languages stay below.
REJECT_EXCESS = 1.5


def letters_only(piece: str) -> str:
    """A piece's words in lower case, each with a space before and behind."""
    words = "".join(c if c.isalpha() else " " for c in piece.lower()).split()
    return f" {' '.join(words)} " if words else ""


@dataclass
class LanguageModels:
    """Models of all languages. For each order, ``grams`` are sorted hashes with a row of
    log-probabilities, and ``contexts`` sorted hashes with the log-weight of the shorter context."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    expected: np.ndarray | None = None
    spread: np.ndarray | None = None
    sharpness: float = 1.0

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability per language and number of characters scored, of each of ``words``."""
        n = len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, n)
        owner = np.repeat(np.arange(n), lengths)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        space = codes == 32
        # Characters back to the space before the word, which is the farthest context.
        reach = np.arange(len(codes)) - np.maximum.accumulate(np.where(np.concatenate([[True], space[:-1]]), np.arange(len(codes)) - 1, 0)) if len(codes) else place
        reach = np.minimum(reach, place)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        todo = np.flatnonzero(place > 0)
        for order in range(ORDER, 0, -1):
            far = np.minimum(order - 1, reach[todo])
            now = todo[far == order - 1]
            later = todo[far < order - 1]
            keys, values = self.grams[order - 1]
            hashes = _gram_hash(codes, now, order)
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            hit = keys[at] == hashes if len(keys) else np.zeros(len(now), bool)
            total[now[hit]] += values[at[hit]]
            now = now[~hit]
            if order > 1:
                keys, values = self.contexts[order - 1]
                hashes = _gram_hash(codes, now - 1, order - 1)
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(now), bool)
                total[now[hit]] += values[at[hit]]
            else:
                total[now] += self.unseen
            todo = np.concatenate([now, later])
        sums = np.zeros((n, len(self.languages)))
        for k in range(len(self.languages)):
            sums[:, k] = np.bincount(owner, total[:, k], minlength=n)
        return sums, np.maximum(lengths - 1, 0)

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in each language, and the characters scored, of each text."""
        pieces, index, last = distinct_pieces(texts, space_cuts)
        words, scored = self.word_scores([letters_only(p) for p in pieces])
        first = np.concatenate([[0], last[:-1]]).astype(np.int64)[:len(last)]

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0.0], np.cumsum(values[index])])
            return sums[last] - sums[first]

        n = np.rint(per_text(scored.astype(float)))
        entropy = [-per_text(words[:, k]) / np.maximum(n, 1) for k in range(len(self.languages))]
        return np.stack(entropy, axis=1) if entropy else np.zeros((len(texts), 0)), n


def _gram_hash(codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    value = np.zeros(len(ends), np.uint64)
    for k in range(order - 1, -1, -1):
        value = mix(value + codes[ends - k], 3)
    return value


def _kneser_ney(words: Counter) -> list[Counter]:
    """Counts for one language: per order the n-gram counts, raw for the highest order and for
    n-grams that start a word, else the number of different characters before."""
    raw = [Counter() for _ in range(ORDER)]
    for word, times in words.items():
        for end in range(1, len(word)):
            for order in range(1, min(ORDER, end + 1) + 1):
                raw[order - 1][word[end - order + 1:end + 1]] += times
    counts = [Counter() for _ in range(ORDER)]
    counts[-1] = raw[-1]
    for order in range(1, ORDER):
        for gram in raw[order]:
            counts[order - 1][gram[1:]] += 1
        for gram, times in raw[order - 1].items():
            if order > 1 and gram[0] == " ":  # nothing stands before a word's space
                counts[order - 1][gram] = times
    return counts


def train_models(texts: list[tuple[str, str]]) -> LanguageModels:
    """Models from pairs of language and text. Every fifth text is kept back for calibration."""
    languages = sorted({language for language, _ in texts})
    words: dict[str, Counter] = defaultdict(Counter)
    for k, (language, text) in enumerate(texts):
        if k % 5 or len(texts) < 5 * len(languages):
            words[language].update(f" {w} " for w in letters_only(text).split())
    counts = {x: _kneser_ney(words[x]) for x in languages}
    alphabet = {c for x in languages for c in counts[x][0]}
    uniform = 1.0 / (len(alphabet) + 1)
    grams, contexts = [], [(np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32))]
    shorter: dict[str, np.ndarray] = {}
    unseen = np.full(len(languages), uniform)
    for order in range(1, ORDER + 1):
        weight: dict[str, np.ndarray] = defaultdict(lambda: np.ones(len(languages)))
        own: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for k, x in enumerate(languages):
            these = counts[x][order - 1]
            once, twice = (sum(c == n for c in these.values()) for n in (1, 2))
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total, kinds = Counter(), Counter()
            for gram, c in these.items():
                total[gram[:-1]] += c
                kinds[gram[:-1]] += 1
            for context, c in total.items():
                weight[context][k] = discount * kinds[context] / c
            for gram, c in these.items():
                own[gram][k] = (c - discount) / total[gram[:-1]]
        level = {g: p + weight[g[:-1]] * (shorter.get(g[1:], unseen) if order > 1 else uniform) for g, p in own.items()}
        if order == 1:
            unseen = weight[""] * uniform
        else:
            contexts.append(_table(weight, languages))
        grams.append(_table(level, languages))
        shorter = level
    models = LanguageModels(languages, grams, contexts, np.log(unseen).astype(np.float32))
    _calibrate(models, texts)
    return models


def _table(values: dict[str, np.ndarray], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    names = list(values)
    if not names:
        return np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32)
    order = len(names[0])
    codes = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.uint64)
    keys = _gram_hash(codes, np.arange(len(names)) * order + order - 1, order)
    by = np.argsort(keys)
    return keys[by], np.log(np.stack([values[g] for g in names])).astype(np.float32)[by]


def _calibrate(models: LanguageModels, texts: list[tuple[str, str]]) -> None:
    """Set each language's expected cross-entropy and its spread for one character, and how
    sharply entropies tell languages apart, from the texts kept back."""
    held = [t for k, t in enumerate(texts) if k % 5 == 0 and letters_only(t[1])]
    models.expected, models.spread = np.full(len(models.languages), np.inf), np.ones(len(models.languages))
    if not held:
        return
    entropy, n = models.text_scores(pa.array([text for _, text in held]))
    label = np.array([models.languages.index(x) for x, _ in held])
    for k in np.unique(label):
        own, size = entropy[label == k, k], n[label == k]
        models.expected[k] = np.median(own)
        models.spread[k] = max(1.0, 1.4826 * np.median(np.abs(own - models.expected[k]) * np.sqrt(size)))
    steps = [2.0 ** k for k in range(0, 8)]
    loss = [-np.log(np.maximum(_posterior(entropy, s)[np.arange(len(label)), label], 1e-9)).mean() for s in steps]
    models.sharpness = steps[int(np.argmin(loss))]


def _posterior(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame, most: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """Up to ``most`` labelled texts of each language, none of them empty or too long; the same for the same documents."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.length("text").between(1, SAMPLE_CHARS))
    chosen = labelled.select("doc_id", "lang", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(SAMPLE_PARTS)).alias("part"))
    for by in (("lang", "part"), ("lang",)):  # so that one frequent language is no single task's work
        order = Window.partitionBy(*by).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("k", F.row_number().over(order)).where(F.col("k") <= most).drop("k")
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    return [(r.lang, r.text) for r in sorted(texts.collect(), key=lambda r: (r.doc_id, r.lang, r.text))]


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, which replace columns of these names; all others stay.

    ``score`` is the calibrated probability of the language among those learned. A text that is
    null or has no letter is ``und`` with score 0 and rejected, and so is every text if no
    language was learned. Repeated rows get equal results; an empty table gives no rows.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    names = docs.columns

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        entropy, n = models.text_scores(batch["text"])
        known = n > 0
        if not models.languages:
            best, score, rejected = np.zeros(len(n), int), np.zeros(len(n)), np.ones(len(n), bool)
            known[:] = False
        else:
            best = entropy.argmin(axis=1)
            score = np.where(known, _posterior(entropy, models.sharpness).max(axis=1), 0.0)
            excess = entropy[np.arange(len(n)), best] - models.expected[best]
            rejected = ~known | (excess * np.sqrt(np.maximum(n, 1)) > REJECT_DEVIATIONS * models.spread[best]) & (excess > REJECT_EXCESS)
        languages = [models.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), known.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score), pa.array(rejected)],
                                          names=[*names, "lang_pred", "score", "rejected"])

    schema = T.StructType(docs.schema.fields[:]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return map_texts(docs.select(*names), each, schema, most=SCORED_BYTES)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, on which models are tested and never trained."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with models of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    models = train_models(labelled_sample(docs.where(~held_out(F.col("doc_id")))))
    out = identify(docs.select("doc_id", "text"), models)
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
