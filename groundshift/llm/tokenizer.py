"""Apply a trained tokenizer from the ``tokenizers`` library to Arrow columns."""

import os
import re
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from groundshift.llm.arrays import to_list_array, sizes_to_offsets
from groundshift.llm.batches import WorkerSingleton
from groundshift.llm.words import WordCache, split_on_whitespace

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Bytes of text to encode at once. Larger slices have more duplicate words and cost little memory.
ENCODING_SLICE_BYTES = 2 << 20

_WORDS_PER_CALL = 500

# Most words are Latin letters with optional trailing punctuation that cannot start a contraction.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = "!-&(-/:;?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _encode_full_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _split_stems_and_marks(words: pa.Array) -> pa.Array:
    """Split each word into two pieces: its ASCII-lowercased letters and its trailing punctuation.

    A word that does not fit this pattern is returned unchanged, followed by an empty string.
    """
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_MARKS}]*$")
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), words)
    offsets = np.repeat(sizes_to_offsets(pc.binary_length(words).to_numpy()), 2)[
        :-1
    ].astype(np.int32)
    offsets[1::2] += pc.binary_length(stems).to_numpy()
    data_buffer = pc.if_else(is_plain, pc.ascii_lower(words), words).buffers()[2]
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data_buffer
    )


class _WordEncoder:
    """Encodes each distinct word once, for tokenizers that encode words independently."""

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer supports word-by-word encoding.

        It must use an end-of-word suffix, ignore whitespace and case, and split off punctuation.
        """
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        text_ids, *piece_ids = _encode_full_texts(
            tokenizer, [" aB.,# \t\n\v\f\r c ", "ab", ".,#", "c"]
        )
        return (
            bool(getattr(tokenizer.model, "end_of_word_suffix", None))
            and all(
                re.fullmatch(rf"\S*[^\s{_LETTERS}{_MARKS}]\S*", token)
                for token in added_tokens
            )
            and text_ids == sum(piece_ids, [])
        )

    def __init__(self, tokenizer: Tokenizer, tokens: pa.Array):
        ends_word = pc.ends_with(tokens, tokenizer.model.end_of_word_suffix).fill_null(
            False
        )
        self._library = tokenizer
        self._ends_word = np.asarray(ends_word)
        self._piece_ids = WordCache(self._encode_pieces)

    def _encode_any(self, pieces: list[str]) -> pa.ListArray:
        encoding = self._library.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(pieces))
        return to_list_array(np.array(encoding.ids, np.int32), sizes_to_offsets(sizes))

    def _encode_stems(self, stems: list[str]) -> pa.ListArray:
        """Encode stems twice as fast as ``_encode_any`` by splitting on end-of-word tokens."""
        ids = np.array(
            _encode_full_texts(self._library, [" ".join(stems)])[0], np.int32
        )
        offsets = np.flatnonzero(np.append(True, self._ends_word[ids]))
        return (
            to_list_array(ids, offsets)
            if len(offsets) == len(stems) + 1
            else self._encode_any(stems)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_stem = np.asarray(pc.match_substring_regex(pieces, f"^[{_LETTERS}]+$"))
        encoded = []
        for mask, encode in (
            (~is_stem, self._encode_any),
            (is_stem, self._encode_stems),
        ):
            batches = batched(pieces.filter(mask).to_pylist(), _WORDS_PER_CALL)
            encoded += [encode(list(batch)) for batch in batches]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_stem, kind="stable"))
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        split = split_on_whitespace(texts)
        if not len(split.words):
            return to_list_array(np.zeros(0, np.int32), split.bounds)
        words = pc.dictionary_encode(split.words)
        ids_by_piece = self._piece_ids(_split_stems_and_marks(words.dictionary))
        ids_by_word = to_list_array(
            ids_by_piece.values, ids_by_piece.offsets.to_numpy()[::2]
        ).take(words.indices)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[split.bounds]
        )


class BpeTokenizer:
    """Encodes without added special tokens, truncation or padding, and decodes every token."""

    def __init__(self, tokenizer_json: bytes):
        # Spark gives each task one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        vocab_size = max(self._library.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._library.id_to_token, range(vocab_size)), pa.string()
        )
        self.ignores_spacing = _WordEncoder.suits(self._library)
        self._by_words = (
            _WordEncoder(self._library, self._tokens) if self.ignores_spacing else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._by_words:
            return self._by_words(texts)
        return pa.array(
            _encode_full_texts(self._library, texts.to_pylist()), TOKEN_IDS_TYPE
        )

    def encode_placed(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of one text and each token's start offset in code points."""
        encoding = self._library.encode(text, add_special_tokens=False)
        starts = [start for start, _ in encoding.offsets]
        return np.array(encoding.ids, np.int32), np.array(starts, np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        all_in_vocab = not self._tokens.null_count and (
            pc.max(flat_ids).as_py() or 0
        ) < len(self._tokens)
        if self._library.decoder is None and all_in_vocab:
            # Without a decoder the library joins the tokens with spaces, which Arrow does faster.
            offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
            return pc.binary_join(
                to_list_array(self._tokens.take(flat_ids), offsets), " "
            )
        texts = self._library.decode_batch(ids.to_pylist(), skip_special_tokens=False)
        return pa.array(texts, pa.string())


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> WorkerSingleton[BpeTokenizer]:
    """Broadcast the tokenizer for use in tasks. The file only needs to exist on the driver."""
    tokenizer_json = Path(path).read_bytes()
    return WorkerSingleton(spark, lambda: BpeTokenizer(tokenizer_json))
