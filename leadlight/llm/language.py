"""Two-stage language identification: predict the family, then the language within it.

Families are classified with one-vs-rest linear SVMs. Closely related languages share most of their
n-grams, so languages within a family use one-vs-one SVMs, which weight only the features that
distinguish each pair. Features are hashed character n-grams of the full text.
"""

import math
import sys
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    lit,
    map_from_arrays,
    row_number,
    try_element_at,
)

from leadlight.llm.ranks import uniform_hash
from leadlight.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    sanitized_text,
    exclude_documents,
)
from leadlight.llm.tasks import flat_map_rows, map_groups
from leadlight.parallel import ensure_parallelism

UNDETERMINED = "und"
SAMPLE_SIZE = 4000
MAX_LANGUAGES = 200
MIN_SCORE = 0.4

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "indic": ("as", "bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LONGEST_NGRAM, _FEATURE_BITS = 4, 16
_CHUNK_CHARACTERS = 2**20
# Excerpt lengths in words. Training data is augmented with excerpts because short texts are the
# hardest to classify.
_EXCERPT_WORDS = (2, 6)
_PENALTY, _EPOCHS, _TOLERANCE = 4.0, 20, 0.05
# Maps margins to confidence: 0.5 on the decision boundary and 0.98 at the SVM margin of 1.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and SVM weights keyed by (family, None) or by language pair."""

    members: Mapping[str, list[str]]
    machines: Mapping[tuple[str, str | None], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its confidence. Ties are broken alphabetically."""
        features, values = ngram_vector(text)
        if not len(features) or not self.members:
            return UNDETERMINED, 0.0

        def margin(positive: str, negative: str | None) -> float:
            return float(self.machines[positive, negative].take(features) @ values)

        family, score = min(self.members), 1.0
        if len(self.members) > 1:
            ranked = sorted((-margin(name, None), name) for name in self.members)
            family, score = ranked[0][1], _confidence((ranked[1][0] - ranked[0][0]) / 2)
        margins = {language: [math.inf] for language in self.members[family]}
        for language, other in combinations(self.members[family], 2):
            margins[language].append(pair_margin := margin(language, other))
            margins[other].append(-pair_margin)
        best = max(
            margins,
            key=lambda name: (sum(x > 0 for x in margins[name]), min(margins[name])),
        )
        return best, score * _confidence(min(margins[best]))


def fit_language_model(
    docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    max_languages: int = MAX_LANGUAGES,
    families: Mapping[str, Collection[str]] = FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` of a bounded sample, fitting each SVM in its own task.

    The sample is selected by text hash and holds at most `sample_size` texts, split evenly across
    the `max_languages` most frequent labels. Rows with no label or no letters are skipped, and
    texts are deduplicated. With no training rows, the model has no languages.
    """
    labelled = docs.select(col("lang").cast("string"), sanitized_text()).filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    hashed = labelled.withColumn("draw", uniform_hash("text"))
    counts = hashed.groupBy("lang").agg(approx_count_distinct("draw").alias("n_texts"))
    sizes = dict(
        counts.orderBy(desc("n_texts"), "lang").take(min(max_languages, sample_size))
    )
    family_of = {
        language: name for name, languages in families.items() for language in languages
    }
    members: dict[str, list[str]] = {}
    for language in sorted(sizes):
        members.setdefault(family_of.get(language, language), []).append(language)
    if len(sizes) < 2:
        return LanguageModel(members, {})

    def build_examples(language: str, text: str, text_hash: float) -> Iterator[tuple]:
        vectors = [
            (features.astype(np.uint16).tobytes(), values.astype(np.float16).tobytes())
            for features, values in map(
                ngram_vector, (text, *_sample_excerpts(text, text_hash))
            )
        ]
        for classifier_key, is_positive in _classifiers_for_language(language, members):
            for index, vector in enumerate(vectors):
                yield *classifier_key, (
                    1 if is_positive else -1
                ), index + text_hash, *vector

    key_schema = "side string, other string"
    training = flat_map_rows(
        _sample_per_language(hashed, sizes, sample_size // len(sizes)),
        build_examples,
        f"{key_schema}, label int, turn double, features binary, values binary",
    )
    fitted = map_groups(
        training, ["side", "other"], _fit_linear_svm, f"{key_schema}, weights binary"
    )
    classifiers = {
        row[:2]: np.frombuffer(row.weights, np.float32) for row in fitted.collect()
    }
    return LanguageModel(members, classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `document` key, `lang_pred` and a `score` from 0 to 1 for every row.

    Predictions use the full text and nothing else. Null texts and texts with no letters are
    `UNDETERMINED` with score 0, as is every text if the model has no languages. Null or duplicate
    ids do not affect predictions, other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return flat_map_rows(
        ensure_parallelism(docs.select(document_key(), sanitized_text()), "document"),
        lambda document, text: [(document, *broadcast_model.value.predict(text))],
        f"{DOCUMENT_KEY}, lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of `languages` (default: any) with at least `min_score`.

    If the model has no languages, it cannot classify, so only texts with no letters are dropped.
    """
    if not model.members:
        return docs.filter(col("text").rlike(r"\p{L}"))
    language = col("lang_pred")
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    rejected = identify_languages(docs, model).filter(
        ~is_allowed | (col("score") < min_score)
    )
    return exclude_documents(docs, rejected)


def ngram_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram indices and the square roots of their relative frequencies.

    Taking square roots gives the vector unit L2 norm and stops a heavily repeated word from
    dominating it.
    """
    chunk_starts = range(0, len(text), _CHUNK_CHARACTERS)
    if len(chunk_starts) <= 1:
        features, counts = np.unique(_hash_ngrams(text), return_counts=True)
    else:
        chunks = (
            _hash_ngrams(text[start : start + _CHUNK_CHARACTERS])
            for start in chunk_starts
        )
        totals = sum(np.bincount(chunk, minlength=2**_FEATURE_BITS) for chunk in chunks)
        features = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return features.astype(np.int32), np.sqrt(
        counts / max(1, counts.sum()), dtype=np.float32
    )


def _hash_ngrams(text: str) -> np.ndarray:
    letters = _letter_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    # Collapse each run of non-letters into a single zero separator.
    letters = letters[:-1][(letters[:-1] | letters[1:]) != 0]
    if not len(letters):
        return letters
    letters = np.append(letters, np.uint32(0))
    ngrams = []
    hashes = np.ones(len(letters) + 1, np.uint32)
    for shift in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ letters[shift:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes)
    return np.concatenate(ngrams) >> (32 - _FEATURE_BITS)


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _sample_per_language(
    df: DataFrame, sizes: Mapping[str, int], quota: int
) -> DataFrame:
    """Select the `quota` lowest-hash texts per language, pre-filtering to keep the shuffle small."""
    rates = [1.25 * quota / max(1, size) for size in sizes.values()]
    rate = try_element_at(map_from_arrays(lit(list(sizes)), lit(rates)), col("lang"))
    candidates = df.filter(col("draw") < rate).dropDuplicates(["lang", "draw"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("turn", rank)
        .filter(col("turn") <= quota)
        .select(*df.columns)
    )


def _sample_excerpts(text: str, text_hash: float) -> Iterator[str]:
    words = text.split()
    rng = np.random.default_rng(int(text_hash * 2**53))
    for n_words in _EXCERPT_WORDS:
        if len(words) > n_words:
            start = rng.integers(len(words) - n_words + 1)
            yield " ".join(words[start : start + n_words])


def _classifiers_for_language(
    language: str, members: Mapping[str, list[str]]
) -> Iterator[tuple]:
    """Yield (classifier key, is positive class) for each classifier trained on a language."""
    for family, languages in members.items():
        if len(members) > 1:
            yield (family, None), language in languages
        for pair in combinations(languages, 2):
            if language in pair:
                yield pair, language == pair[0]


def _fit_linear_svm(examples: pa.Table) -> list[list]:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    columns = (
        examples[name].to_pylist() for name in ("turn", "label", "features", "values")
    )
    vectors = [
        (label, np.frombuffer(features, np.uint16), np.frombuffer(values, np.float16))
        for _, label, features, values in sorted(zip(*columns))
    ]
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            label, indices, values = vectors[i]
            vector = label * values.astype(np.float32)
            dual = min(
                _PENALTY, max(0.0, duals[i] + 1 - float(weights.take(indices) @ vector))
            )
            if step := dual - duals[i]:
                weights[indices] += step * vector
                duals[i], max_step = dual, max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return [
        [examples["side"][0].as_py()],
        [examples["other"][0].as_py()],
        [weights.tobytes()],
    ]


def _confidence(margin: float) -> float:
    return (1 + math.tanh(_CONFIDENCE_SLOPE * margin / 2)) / 2
