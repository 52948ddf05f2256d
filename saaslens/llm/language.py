"""Language identification by nearest centroid.

A text becomes a vector of hashed two- and three-byte n-gram counts of its
lower-cased letters, damped by a logarithm, weighted by inverse document
frequency and scaled to length one. Every language has several centroids,
found by spherical k-means, so that short texts, shouting or lists don't
blur one average. The nearest centroid by cosine gives the language. A text is
rejected if it lies much farther from it than training texts of its length do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.textops import chunks, text_bytes

FEATURES = 8192
#: The label of a text that is null or has no letter.
UNDETERMINED = "und"

_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
# All digits are one sign. Beside letters it tells codes and dumps from words.
_FOLD[48:58] = 48


@dataclass
class LanguageModel:
    """``limits[i]`` is the least similarity of a text with 2**i to 2**(i + 1) letters."""

    labels: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray


def ngram_counts(column: pa.Array) -> np.ndarray:
    """One row of hashed counts for each text, of n-grams with a letter; signs count as spaces."""
    raw, offsets = text_bytes(pc.utf8_lower(column))
    n = len(offsets) - 1
    folded = np.append(_FOLD[raw], np.uint32([32, 32]))
    row = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(offsets))
    pair = folded[:-2] << np.uint32(8) | folded[1:-1]
    triple = pair << np.uint32(8) | folded[2:]
    inside = np.ones(len(raw) + 1, bool)
    inside[np.maximum(offsets[1:], 1) - 1] = False
    letter = folded >= 97
    letter = letter[:-2] | letter[1:-1], letter[2:]
    keep_pair = inside[:-1] & letter[0]
    inside[np.maximum(offsets[1:], 2) - 2] = False
    keep_triple = inside[:-1] & (letter[0] | letter[1])
    out = np.zeros(n * FEATURES, np.float32)
    for codes, keep, factor in ((pair, keep_pair, 2654435761), (triple, keep_triple, 2246822519)):
        at = (codes * np.uint32(factor)) >> np.uint32(32 - 13)
        out += np.bincount(row[keep] + at[keep], minlength=n * FEATURES)
    return out.reshape(n, FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class _Sample:
    """Sparse rows: the features and values of text i lie between ``ends[i]`` and ``ends[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray

    def dense(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The chosen rows, a few hundred at a time, with their places among ``rows``."""
        for start in range(0, len(rows), 256):
            at = np.arange(start, min(start + 256, len(rows)))
            out = np.zeros((len(at), FEATURES), np.float32)
            for line, row in zip(out, rows[at]):
                own = slice(self.ends[row], self.ends[row + 1])
                line[self.features[own]] = self.values[own]
            yield at, out

    def similarity(self, rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.vstack([block @ centres.T for _, block in self.dense(rows)])

    def means(self, rows: np.ndarray, cluster: np.ndarray, count: int) -> np.ndarray:
        total = np.zeros((count, FEATURES), np.float32)
        for at, block in self.dense(rows):
            total += (cluster[at] == np.arange(count)[:, None]).astype(np.float32) @ block
        return _unit(total)


def _weighed(batches: list[pa.RecordBatch]) -> tuple[_Sample, np.ndarray]:
    """The texts as TF-IDF vectors of length one, and the weight of each feature."""
    features, values, sizes = [], [], []
    for batch in batches:
        counts = ngram_counts(batch.column("t"))
        row, feature = np.nonzero(counts)
        features.append(feature.astype(np.int16))
        values.append(np.log1p(counts[row, feature]))
        sizes.append(np.bincount(row, minlength=len(counts)))
    features, values, sizes = np.concatenate(features), np.concatenate(values), np.concatenate(sizes)
    weights = (np.log((1 + len(sizes)) / (1 + np.bincount(features, minlength=FEATURES))) + 1).astype(np.float32)
    values *= weights[features]
    ends = np.append(0, np.cumsum(sizes))
    lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), values**2, len(sizes))).astype(np.float32)
    return _Sample(features, values / np.repeat(np.maximum(lengths, 1e-12), sizes), ends), weights


def _cluster(sample: _Sample, rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; each start lies far from those before it, but isn't an outlier. Tiny clusters go."""
    centres = sample.means(rows, np.zeros(len(rows), int), 1)
    while len(centres) < min(k, len(rows)):
        far = np.argsort(sample.similarity(rows, centres).max(axis=1))[len(rows) // 5]
        centres = np.vstack([centres, next(sample.dense(rows[[far]]))[1]])
    for _ in range(10):
        nearest = sample.similarity(rows, centres).argmax(axis=1)
        used = np.bincount(nearest, minlength=len(centres)) > 0
        centres = np.where(used[:, None], sample.means(rows, nearest, len(centres)), centres)
    sizes = np.bincount(sample.similarity(rows, centres).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(sizes.max(), len(rows) / 50)]


def _length_class(column: pa.Array) -> np.ndarray:
    letters = pc.utf8_length(pc.replace_substring_regex(pc.fill_null(column, ""), r"\P{L}+", ""))
    return np.log2(np.maximum(letters.to_numpy(zero_copy_only=False), 1)).astype(np.int64)


def _limits(similarity: np.ndarray, classes: np.ndarray, slack: float) -> np.ndarray:
    """A share of the similarity that all but one in a hundred texts of about that length reach."""
    out = np.zeros(40)
    for i in range(len(out)):
        apart = np.abs(classes - i)
        enough = np.sort(apart)[min(len(apart), 30) - 1]
        out[i] = slack * np.quantile(similarity[apart <= enough], 0.01)
    return out


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    sample_docs: int = 4000, sample_chars: int = 20_000, clusters: int = 4, slack: float = 0.33,
) -> LanguageModel:
    """Learn centroids from a sample of labelled texts.

    The sample holds about ``sample_docs`` texts of at most ``sample_chars``
    characters, shared evenly among the languages and picked by a hash of
    ``key``. Rows without a text, a letter or a label don't count. If none is
    left, as in an empty table, the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("l is not null")
    sizes = dict(rows.groupBy("l").count().collect())
    nothing = LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros(40))
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for l, n in sizes.items() for x in (l, min(1.0, sample_docs / len(sizes) / n))])
    picked = F.pmod(F.xxhash64("k", F.lit("language sample")), F.lit(1_000_000)) < share[F.col("l")] * 1_000_000
    sample = rows.where(picked).where(F.length("t").between(1, sample_chars) & F.col("t").rlike(r"\p{L}")).select("t", "l").toArrow()
    if not sample.num_rows:
        return nothing
    batches = [piece for batch in sample.to_batches() for piece in chunks(iter([batch]), "t", 1_000_000, 500)]
    vectors, weights = _weighed(batches)
    given = np.array(sample.column("l").to_pylist())
    labels, centres = [], []
    for label in sorted(set(given)):
        own = _cluster(vectors, np.flatnonzero(given == label), clusters)
        labels += [str(label)] * len(own)
        centres.append(own)
    centroids = np.vstack(centres).astype(np.float32)
    similarity = vectors.similarity(np.arange(len(given)), centroids).max(axis=1)
    return LanguageModel(labels, centroids, weights, _limits(similarity, np.concatenate([_length_class(b.column("t")) for b in batches]), slack))


def _predict(model: LanguageModel, text: str):
    names = np.array([*model.labels, UNDETERMINED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, 1_000_000, 500):
            column = batch.column(text)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not model.labels:
                near = np.zeros((batch.num_rows, 1))
            else:
                near = _unit(np.log1p(ngram_counts(column)) * model.weights) @ model.centroids.T
            best = np.where(lettered, near.argmax(axis=1), len(names) - 1)
            score = np.where(lettered, np.clip(near.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best]), pa.array(score), pa.array(~lettered | (score < model.limits[_length_class(column)]))],
                names=[*batch.schema.names, "lang_pred", "score", "rejected"],
            )

    return run


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    A null text or one without a letter is ``und``, scores 0 and is
    rejected. A model that knows no language calls all texts ``und`` and rejects
    only those. Columns of these three names are replaced.
    """
    rows = documents.drop("lang_pred", "score", "rejected")
    kinds = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    return rows.mapInArrow(_predict(model, text), f"{kinds}, lang_pred string, score double, rejected boolean")
