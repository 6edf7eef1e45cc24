"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Every letter has a random vector
of +1 and -1 values. An n-gram's vector is the product of its letters' vectors, each rotated by its position, and a
text's profile is the sum over its n-grams. A language's prototype is the sum of its texts' profiles, so tasks
aggregate map-side and only one vector per language and task is shuffled.

Letters from any script are included and lowercased. Each run of other characters collapses to a single space.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from orderlake.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    sizes_to_parent_indices,
    mix64,
)
from orderlake.llm.batches import (
    Batches,
    decode_texts,
    map_batches,
    iter_text_chunks,
    append_columns,
    append_fields,
)
from orderlake.llm.documents import (
    with_doc_key,
    select_and_cast,
    restore_columns,
    select_id_and_text,
)

UNDETERMINED = "und"

_MAX_PROTOTYPE_VALUES = 2**23
_NGRAM_BATCH_SIZE = 512
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class ProfileSpace:
    """Profile settings: the number of `dimensions` (a multiple of 64), the n-gram length and the letter vector seed."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64 or self.gram_letters < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and an n-gram needs a letter"
            )

    def profiles(self, texts: list[str], pooled: bool = False) -> np.ndarray:
        """Return one profile per text, or their sum as a single row if `pooled`. Texts with no letters get zeros."""
        n_rows = 1 if pooled else len(texts)
        text_indices, ngram_ids, vocabulary = self._grams(texts)
        flat_indices = ngram_ids if pooled else ngram_ids * n_rows + text_indices
        counts = np.bincount(flat_indices, minlength=len(vocabulary) * n_rows).reshape(
            -1, n_rows
        )
        negative_counts = np.zeros((n_rows, self.dimensions))
        for start in range(0, len(vocabulary), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            negative_counts += counts[batch].T.astype(np.float32) @ self.bind(
                vocabulary[batch]
            ).astype(np.float32)
        return counts.sum(axis=0)[:, None] - 2 * negative_counts

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a bit vector. A set bit represents -1, so XOR acts as multiplication."""
        word_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        packed_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for pos, letters in enumerate(ngrams.astype(np.uint64).T):
            vectors = mix64(
                mix64(letters + np.uint64(self.seed << 32))[:, None] + word_indices
            )
            packed_bits ^= np.roll(vectors.astype("<u8").view(np.uint8), pos, axis=1)
        return np.unpackbits(packed_bits, axis=1)

    def _grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and ID of each n-gram occurrence, and the code points for each ID."""
        letters, text_indices = _padded_code_points(
            texts, margin=max(1, self.gram_letters // 2)
        )
        n_windows = max(0, len(letters) - self.gram_letters + 1)
        hashes = np.zeros(n_windows, np.uint64)
        has_letter = np.zeros(n_windows, bool)
        for pos in range(self.gram_letters):
            hashes = hashes * GOLDEN_RATIO + letters[pos : pos + n_windows]
            has_letter |= letters[pos : pos + n_windows] != _SPACE_CODE_POINT
        starts = np.flatnonzero(
            has_letter
            & (text_indices[:n_windows] == text_indices[self.gram_letters - 1 :])
        )
        encoded = pa.array(hashes[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        start_by_id = np.empty(len(encoded.dictionary), np.int64)
        start_by_id[ngram_ids] = starts
        return (
            text_indices[starts],
            ngram_ids,
            letters[start_by_id[:, None] + np.arange(self.gram_letters)],
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned `languages` in alphabetical order, and their L2-normalized `prototypes`."""

    space: ProfileSpace
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, space: ProfileSpace = ProfileSpace()
    ) -> "LanguageProfiles":
        """Fit prototypes on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

        Prototypes are broadcast, so this raises ValueError if they would exceed 64 MiB (thousands of labels).
        """
        labelled = select_and_cast(docs, lang="string", text="string").filter(
            col("lang").isNotNull()
        )
        partial_sums = map_batches(
            labelled, _sum_language_profiles, "lang string, profile array<long>", space
        )
        dimension_sums = (
            partial_sums.select("lang", posexplode("profile"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("col"))
        )
        vectors = dimension_sums.groupBy("lang").agg(
            sort_array(collect_list(struct("pos", "col")))["col"]
        )
        max_languages = _MAX_PROTOTYPE_VALUES // space.dimensions
        rows = vectors.orderBy("lang").limit(max_languages + 1).collect()
        if len(rows) > max_languages:
            raise ValueError(
                f"the column lang holds more than {max_languages} languages"
            )
        prototypes = np.array([vector for _, vector in rows], float).reshape(
            -1, space.dimensions
        )
        return cls(space, [lang for lang, _ in rows], _normalize_rows(prototypes))

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language by cosine similarity, and that similarity clipped to [0, 1]."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = self.space.profiles(texts)
        similarities = (_normalize_rows(profiles) @ self.prototypes.T).round(12)
        predictions = zip(similarities.argmax(axis=1), profiles.any(axis=1))
        languages = [
            self.languages[best] if has_letters else UNDETERMINED
            for best, has_letters in predictions
        ]
        return languages, similarities.max(axis=1).clip(0, 1)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and the cosine similarity `score` for every row.

    Each prediction uses only that row's full text, so no shuffle is needed. Null texts and texts with no letters get
    `und` and 0, as do all texts if no language was learned. Ties are broken alphabetically.
    """
    return _with_language(select_id_and_text(docs), profiles, passed=["doc_id"])


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.05
) -> DataFrame:
    """Keep rows that are not `und` and score at least `min_score`. Unrelated profiles score about 1/sqrt(dimensions)."""
    keyed_docs = with_doc_key(docs)
    scored = _with_language(keyed_docs, profiles, passed=keyed_docs.columns)
    return restore_columns(
        scored.filter((col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)),
        docs,
    )


def _with_language(
    docs: DataFrame, profiles: LanguageProfiles, passed: list[str]
) -> DataFrame:
    schema = append_fields(
        docs.select(*passed).schema, "lang_pred string, score double"
    )
    return map_batches(
        docs,
        _predict_batches,
        schema,
        docs.sparkSession.sparkContext.broadcast(profiles),
        passed,
    )


def _predict_batches(
    batches: Batches, profiles: Broadcast, passed: list[str]
) -> Batches:
    for chunk in iter_text_chunks(batches, max_bytes=2**18, row_bytes=1024):
        languages, scores = profiles.value.nearest(decode_texts(chunk["text"]))
        yield append_columns(
            chunk.select(passed),
            lang_pred=pa.array(languages, pa.string()),
            score=scores,
        )


def _sum_language_profiles(batches: Batches, space: ProfileSpace) -> Batches:
    sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
    for chunk in iter_text_chunks(batches, max_bytes=2**20):
        texts_by_language = defaultdict(list)
        for lang, text in zip(decode_texts(chunk["lang"]), decode_texts(chunk["text"])):
            texts_by_language[lang].append(text)
        for lang, texts in texts_by_language.items():
            sums[lang] += space.profiles(texts, pooled=True)[0].astype(np.int64)
    for lang, profile in sums.items():
        if profile.any():
            yield pa.record_batch({"lang": [lang], "profile": [profile]})


def _padded_code_points(texts: list[str], margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and their text indices, padding each text with `margin` spaces on both sides."""
    padded = [f"{' ' * margin}{text.lower()}{' ' * margin}" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[alphabet] = [
        code_point if chr(code_point).isalpha() else _SPACE_CODE_POINT
        for code_point in alphabet
    ]
    letters = char_map.take(code_points)
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    keep_mask = letters != _SPACE_CODE_POINT
    keep_mask[1:] |= letters[:-1] != _SPACE_CODE_POINT
    keep_mask[offsets[:-1, None] + np.arange(margin)] = True
    keep_mask[offsets[1:, None] - np.arange(1, margin)] = True
    positions = np.flatnonzero(keep_mask)
    return letters.take(positions), sizes_to_parent_indices(
        np.diff(np.searchsorted(positions, offsets))
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
