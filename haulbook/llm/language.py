"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

Each language has a reference text and a suffix automaton built from it. A text is greedily parsed into the longest
phrases that occur in the reference. Encoding a phrase takes about `log2(reference length)` bits, so the phrase count
times that cost, divided by the text length, estimates the cross entropy. The language with the lowest is predicted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.corpus import sanitize_utf8
from haulbook.llm.words import RaggedArray, normalise_texts, iter_batch_slices

UNDETERMINED = "und"
# Texts are split into segments for vectorised parsing. Each split adds at most one phrase per language.
SEGMENT_BYTES = 256
_NOISE_BITS = 8.0
# Segments are short, so they need a larger margin than a full text to be classified confidently.
_MIN_SEGMENT_SCORE = 0.12
# Multipliers on a language's in-language and foreign-language entropy. The larger product is its entropy ceiling.
_TIMES_OWN, _TIMES_FOREIGN = 1.4, 0.8
# Per-text tolerance above the ceiling, so that a name or an address does not get a short text rejected as foreign.
_SPARE_BITS = 256
_PREDICTION_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "entropy": "double",
    "lang_shares": "map<string, double>",
}


class SuffixAutomaton:
    """Automaton accepting the substrings of a reference, stored as a transition table that restarts on a mismatch."""

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        # Symbol 0 is trailing padding, and symbol 1 is any byte that does not occur in the reference.
        self._symbols = np.ones(256, np.int32)
        self._symbols[alphabet] = np.arange(2, len(alphabet) + 2)
        self._symbols[0] = 0
        states = _build_transitions(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        targets = np.zeros((len(states), len(alphabet) + 2), np.int32)
        for state, transitions in enumerate(states):
            for symbol, target in transitions.items():
                targets[state, symbol] = target
        starts_phrase = targets == 0
        np.copyto(targets, targets[0].copy(), where=starts_phrase)
        starts_phrase[0, :], starts_phrase[:, 0] = True, False
        # Each entry packs the next state's row offset with a start-of-phrase flag in the lowest bit.
        targets *= 2 * targets.shape[1]
        targets += starts_phrase
        self._table = targets.ravel()
        # A phrase is encoded as either an offset into the reference or a literal byte.
        self.bits_per_phrase = np.log2(len(reference) + 256)

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy parse of each column of a zero-padded byte matrix."""
        steps = self._symbols[segments]
        row_offsets = np.zeros(segments.shape[1], np.int32)
        for step in steps:
            self._table.take(row_offsets + step, out=step, mode="clip")
            row_offsets = step >> 1
        return (steps & 1).sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """The normalised reference text of each language. Automata are built lazily in the process that uses them."""

    references: Mapping[str, bytes]

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(reference) for reference in self.references.values()]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, returning a struct of the columns that `identify_language` adds."""
        return pa.concat_arrays(
            [
                self._predict_slice(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    def entropy_ceilings(self) -> dict[str, float]:
        """Return, per predicted language, the bits per byte above which a text is treated as an unknown language.

        The last quarter of every reference is held out and parsed against the first three quarters of the language's
        reference. Its own holdout estimates in-language entropy, unless the sample is full of near duplicates. The
        other holdouts estimate foreign-language entropy, unless one is closely related. Either problem makes the
        ceiling too low, so the higher of the two is used.
        """
        splits = {
            label: len(reference) * 3 // 4
            for label, reference in self.references.items()
        }
        holdouts = [self.references[label][split:] for label, split in splits.items()]
        ceilings = {}
        for index, (label, split) in enumerate(splits.items()):
            bits, segments = _compute_segment_bits(
                holdouts, [SuffixAutomaton(self.references[label][:split])]
            )
            entropies = np.add.reduceat(bits[:, 0], segments.bounds[:-1]) / [
                len(holdout) for holdout in holdouts
            ]
            foreign_entropy = np.delete(entropies, index).min(initial=_NOISE_BITS)
            ceilings[label] = float(
                max(_TIMES_OWN * entropies[index], _TIMES_FOREIGN * foreign_entropy)
            )
        return ceilings

    def _predict_slice(self, texts: pa.Array) -> pa.StructArray:
        bits, segments = _compute_segment_bits(normalise(texts), self._automata)
        starts = segments.bounds[:-1]
        sizes = np.add.reduceat(segments.values, starts)
        predictions, _, scores = _select_best_language(
            np.add.reduceat(bits, starts), sizes
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = has_letter & bool(self.references)
        segment_predictions, min_bits, segment_scores = _select_best_language(
            bits, segments.values
        )
        confident_mask = (
            segment_predictions[:, None] == np.arange(len(self.references))
        ) & (segment_scores >= _MIN_SEGMENT_SCORE)[:, None]
        shares = (
            np.add.reduceat(confident_mask * segments.values[:, None], starts)
            * is_classifiable[:, None]
            / sizes[:, None]
        )
        text_indices, language_indices = np.nonzero(shares)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        labels = pa.array([*self.references, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [
                labels.take(
                    np.where(is_classifiable, predictions, len(self.references))
                ),
                pa.array(np.where(is_classifiable, scores, 0)),
                pa.array(
                    np.add.reduceat(min_bits, starts) / sizes, mask=~is_classifiable
                ),
                pa.MapArray.from_arrays(
                    offsets,
                    labels.take(language_indices),
                    shares[text_indices, language_indices],
                ),
            ],
            list(_PREDICTION_COLUMNS),
        )


def normalise(texts: pa.Array) -> list[bytes]:
    """Reduce each text to its lowercased runs of letters, separated and surrounded by single spaces."""
    return [
        b" ".join([b"", *text.split(), b""])
        for text in normalise_texts(texts, keep_digits=False)
    ]


def fit_language_model(
    docs: DataFrame,
    passages: int = 512,
    passage_bytes: int = 128,
    total_passages: int = 4096,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of at most `passages` passages of `passage_bytes` bytes per language.

    All labelled text is split into passages, which are hashed into `passages` buckets, and each bucket keeps the one
    with the lowest hash. Sampling therefore takes one pass, ignores duplicates, and depends only on texts and labels.
    If the languages together fill more than `total_passages` buckets, they all use fewer. This bounds the model size,
    as the automata take about 500 times the sample's size in memory on each worker.

    Rows without a label or without any letters are ignored. Empty input produces a model with no languages.
    """
    if min(passages, passage_bytes, total_passages) < 1:
        raise ValueError("the sample needs at least one passage of one byte")
    labelled = docs.select(
        F.col(label_column).cast("string").alias("label"),
        sanitize_utf8(text_column).cast("binary").alias("bytes"),
    ).filter(F.isnotnull("label") & (F.length("bytes") > 0))
    passage = F.substring("bytes", F.col("start"), passage_bytes)
    sample = (
        labelled.withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("bytes"), F.lit(passage_bytes))),
        )
        .select("label", passage.alias("passage"), F.xxhash64(passage).alias("hash"))
        .groupBy(F.pmod("hash", F.lit(passages)).alias("slot"), "label")
        .agg(F.min_by("passage", "hash").alias("passage"))
        .orderBy("slot", "label")
        .take(total_passages)
    )
    texts_by_label = defaultdict(list)
    for row in sorted(sample, key=lambda row: row.label):
        texts_by_label[row.label].append(row.passage.decode(errors="ignore"))
    references = normalise(
        pa.array([" ".join(texts) for texts in texts_by_label.values()], pa.string())
    )
    return LanguageModel(
        {
            label: reference
            for label, reference in zip(texts_by_label, references)
            if reference.strip()
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Classify each full text independently, adding `lang_pred`, a `score` in [0, 1], `entropy` and `lang_shares`.

    The score is the fraction of bits that the best language saves over the second best, or over raw bytes if those
    take fewer bits. It is near 0 for mixed-language text, where `lang_shares` maps each language to the fraction of
    the text in segments confidently assigned to it. A language missing from the model can score well as its closest
    relative. Detect this by high `entropy`: the bits per byte when each segment is encoded in its best language.

    Ties are broken by label order. Texts that are null or have no letters get `und`, score 0 and no shares, as do
    all texts if the model is empty. Every row is returned, and existing columns with these four names are overwritten.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_COLUMNS})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.05,
    min_share: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows predicted to be in one of `languages` (default: all of the model's languages), unchanged.

    A text must either reach `min_score` or have `min_share` of its length confidently assigned to those languages.
    This keeps texts that mix several target languages even if none has a large margin. A text above the model's
    `entropy_ceilings` is treated as an unknown language and dropped regardless of its score.
    """
    target_languages = list(model.references if languages is None else languages)
    prediction = _predict_language(docs.sparkSession, model, text_column)
    target_share = sum(
        (
            F.zeroifnull(prediction["lang_shares"][label])
            for label in dict.fromkeys(target_languages)
        ),
        F.lit(0.0),
    )
    is_confident = (prediction["score"] >= min_score) | (target_share >= min_share)
    ceilings = F.create_map(
        *(F.lit(value) for pair in model.entropy_ceilings().items() for value in pair)
    )
    excess_entropy = (
        prediction["entropy"]
        - ceilings.cast("map<string, double>")[prediction["lang_pred"]]
    )
    is_known_language = (
        excess_entropy * F.octet_length(F.col(text_column).cast("string"))
        <= _SPARE_BITS
    )
    return docs.filter(
        prediction["lang_pred"].isin(target_languages)
        & is_confident
        & is_known_language
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(LanguageModel(model.references))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_COLUMNS.items()
    )
    return F.arrow_udf(lambda texts: broadcast_model.value.predict(texts), schema)(
        sanitize_utf8(text_column)
    )


def _compute_segment_bits(
    texts: Sequence[bytes], automata: Sequence[SuffixAutomaton]
) -> tuple[np.ndarray, RaggedArray]:
    """Return the encoding costs in bits, with shape (segments, automata), and each text's segment sizes in bytes."""
    counts = np.array([(len(text) - 1) // SEGMENT_BYTES + 1 for text in texts])
    padded = b"".join(
        text.ljust(count * SEGMENT_BYTES, b"\0") for text, count in zip(texts, counts)
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    bits = np.empty((counts.sum(), len(automata)))
    for index, automaton in enumerate(automata):
        bits[:, index] = automaton.count_phrases(segments) * automaton.bits_per_phrase
    return bits, RaggedArray.of_sizes(np.count_nonzero(segments, axis=0), counts)


def _select_best_language(
    bits: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's best language index, bit cost and score, given per-language costs and text sizes in bytes."""
    padded = np.pad(bits, ((0, 0), (0, 2)), constant_values=np.inf)
    best, second_best = np.sort(padded, axis=1)[:, :2].T
    return (
        padded.argmin(axis=1),
        best,
        np.maximum(1 - best / np.minimum(second_best, _NOISE_BITS * sizes), 0),
    )


def _build_transitions(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build suffix automaton transitions with the online algorithm of Blumer et al. (1985). The initial state is 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
