"""BPE token counting using a heap and a linked list, without materializing the tokens."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haulbook.llm.corpus import sanitize_utf8

# SentencePiece encodes a space as "▁". It only occurs as a piece prefix, so merges never cross word boundaries.
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_LENGTH = 64
_PIECE_SAMPLE_SIZE = 2000
_PRIVATE_USE_START = 0xE000
_NEVER_MATCH_PATTERN = "(?!)"


def count_merges(
    word: str, ranks: Mapping[str, int], left_sizes: Sequence[int] = ()
) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    A pair's rank is looked up by its concatenated text. If `left_sizes` is given (one entry per rank), a pair
    merges only when its left symbol has that length.

    Symbols are identified by their start index and form a doubly linked list through `nxt` and `prev`.
    Heap entries invalidated by a merge are deleted lazily: they are skipped when popped.
    """
    size, get_rank = len(word), ranks.get
    nxt = list(range(1, size + 2))
    prev = list(range(-1, size))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        rank, left, end = heappop(heap)
        right = nxt[left]
        if nxt[right] != end or (left_sizes and left_sizes[rank] != right - left):
            continue
        merges += 1
        nxt[left], prev[end], nxt[right] = end, left, size
        if left > 0 and (rank := get_rank(word[prev[left] : end])) is not None:
            heappush(heap, (rank, prev[left], end))
        if end < size and (rank := get_rank(word[left : nxt[end]])) is not None:
            heappush(heap, (rank, left, nxt[end]))
    return merges


def _find_disjoint_alphabets(pieces: Iterable[str]) -> list[set[str]]:
    """Return minimal disjoint character sets such that every multi-character piece fits in one, largest first."""
    alphabets: list[set[str]] = []
    for piece in pieces:
        if len(piece) > 1 and not any(
            alphabet.issuperset(piece) for alphabet in alphabets
        ):
            merged = set(piece).union(
                *(alphabet for alphabet in alphabets if not alphabet.isdisjoint(piece))
            )
            alphabets = [
                merged,
                *(alphabet for alphabet in alphabets if alphabet.isdisjoint(piece)),
            ]
    return sorted(alphabets, key=len, reverse=True)


@dataclass(frozen=True)
class Vocabulary(ABC):
    """A serialized BPE model. Its tokenizer library handles parsing and text preprocessing, but not merging."""

    model: bytes

    @staticmethod
    def read(spark: SparkSession, path: str) -> Vocabulary:
        """Load a `.json` or `.model` file through Spark, rejecting models that would be counted incorrectly."""
        vocabulary_cls = ByteVocabulary if path.endswith(".json") else PieceVocabulary
        vocabulary = vocabulary_cls(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
        vocabulary.require_countable()
        return vocabulary

    @abstractmethod
    def require_countable(self) -> None:
        """Raise `ValueError` if the model uses a feature that token counting does not support."""

    @abstractmethod
    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""

    @abstractmethod
    def _count_word(self, word: str) -> int:
        """Return the number of tokens in a word: initial symbols minus merges."""

    def _count_words(self, words: Sequence[str]) -> int:
        short = [word for word in words if len(word) <= _MAX_CACHED_WORD_LENGTH]
        long = (
            [word for word in words if len(word) > _MAX_CACHED_WORD_LENGTH]
            if len(short) < len(words)
            else []
        )
        return sum(map(self._count_remembered, short)) + sum(
            map(self._count_word, long)
        )

    @cached_property
    def _count_remembered(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self._count_word)


class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback. Special tokens such as `<s>` are treated as plain text."""

    def require_countable(self) -> None:
        processor = self._processor
        pieces = list(self._ranks)
        sample_text = "".join(pieces[:_PIECE_SAMPLE_SIZE])
        if (
            not processor.is_byte(processor.piece_to_id("<0x00>"))
            or not all(map(_WORD_PATTERN.fullmatch, pieces))
            or self.count(sample_text) != len(processor.encode(sample_text))
        ):
            raise ValueError(
                "this is not a BPE model with byte fallback whose pieces stay within words"
            )

    def count(self, text: str) -> int:
        return self._count_words(self._runs.findall(self._processor.normalize(text)))

    def _count_word(self, word: str) -> int:
        """Count the tokens in a word. Out-of-vocabulary characters fall back to one symbol per byte."""
        num_symbols = len(word)
        if not self._characters.issuperset(word):
            num_symbols += sum(
                len(character.encode()) - 1
                for character in word
                if character not in self._characters
            )
        return num_symbols - count_merges(word, self._ranks)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        """The merge rank of each non-special piece. Pieces with equal scores share a rank."""
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        return {piece: rank_by_score[score] for piece, score in scores.items()}

    @cached_property
    def _runs(self) -> re.Pattern[str]:
        """A regex that segments words at boundaries no merge can cross, such as between letters and punctuation.

        Segments repeat more often than whole words, and usually stay short even in text without spaces.
        """
        alphabets = _find_disjoint_alphabets(piece.lstrip("▁") for piece in self._ranks)
        alternatives = "".join(
            f"[{re.escape(''.join(sorted(alphabet)))}]+|" for alphabet in alphabets
        )
        return re.compile(f"▁*(?:{alternatives}[^▁]|\\Z)")

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self._ranks if len(piece) == 1)


class ByteVocabulary(Vocabulary):
    """A byte-level BPE model of the `tokenizers` library. An added token, such as `<|endoftext|>`, counts as one."""

    def require_countable(self) -> None:
        config = json.loads(self.model)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        if (
            model.get("type") != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or "ByteLevel"
            not in (
                step.get("type")
                for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
            )
            or not all(
                byte + suffix in model["vocab"]
                for byte in ByteLevel.alphabet()
                for suffix in suffixes
            )
            or len(self._merges[0]) != len(model["merges"])
        ):
            raise ValueError(
                "this is not a plain byte-level BPE model with one merge for each token"
            )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if (
                token.single_word
                or token.lstrip
                or token.rstrip
                or (token.normalized and config.get("normalizer"))
            ):
                raise ValueError(
                    f"the added token {token.content} is not matched just as it is written"
                )

    def count(self, text: str) -> int:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = self._added_tokens.split(text)
        normalized = (
            parts if normalizer is None else map(normalizer.normalize_str, parts)
        )
        words = [
            word
            for part in normalized
            if part
            for word, _ in pre_tokenizer.pre_tokenize_str(part)
        ]
        return self._count_words(words) + len(parts) - 1

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(
            self._symbols(word + self._word_end), *self._merges
        )

    def _symbols(self, token: str) -> str:
        """Encode each initial symbol as one character. The last byte and its end-of-word suffix form one symbol."""
        stem = token.removesuffix(self._word_end)
        return (
            token
            if stem in (token, "")
            else stem[:-1] + chr(_PRIVATE_USE_START + ord(stem[-1]))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.model)

    @cached_property
    def _word_end(self) -> str:
        return self._tokenizer.model.end_of_word_suffix or ""

    @cached_property
    def _merges(self) -> tuple[dict[str, int], list[int]]:
        """The `ranks` and `left_sizes` for `count_merges`. Older files store each pair as a space-separated string."""
        raw_merges = json.loads(self.model)["model"]["merges"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        ]
        ranks = {
            left + self._symbols(right): rank
            for rank, (left, right) in enumerate(pairs)
        }
        return ranks, [len(left) for left, _ in pairs]

    @cached_property
    def _added_tokens(self) -> re.Pattern[str]:
        contents = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return re.compile(
            "|".join(map(re.escape, sorted(contents, key=len, reverse=True)))
            or _NEVER_MATCH_PATTERN
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full text, excluding BOS and EOS tokens.

    Special tokens in the text follow the tokenizer library's default handling. Null or empty text has zero tokens.
    Rows are counted independently and none are dropped. An existing `n_tokens` column is overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        type(vocabulary)(vocabulary.model)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_vocab.value.count(text.as_py() or "") for text in texts],
            pa.int64(),
        )

    return docs.withColumn(
        "n_tokens", F.arrow_udf(count_batch, "long")(sanitize_utf8(text_column))
    )
