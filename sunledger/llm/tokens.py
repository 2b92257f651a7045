"""Batch tokenization that produces the same token ids as encoding each text with the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from sunledger.llm.batches import (
    to_binary_array,
    flatten_text_bytes,
    lengths_to_offsets,
)

_TEXTS_PER_CALL = 256

# Words that a byte-level pre-tokenizer never splits: Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# Byte classes used to find word boundaries.
_OTHER, _SPACE, _VISIBLE, _LETTER, _MARK = range(5)


class BatchEncoder:
    """Encodes texts using a `tokenizers` JSON definition, without adding special tokens.

    Byte-level byte-pair encoding (BPE) never merges across the boundary at a word's leading space or trailing
    punctuation. For these tokenizers, each distinct word in a batch is encoded once, and `tiktoken` applies the
    merges for plain words. This produces the same ids about ten times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._merger = (
            _build_line_encoding(config["model"]["vocab"])
            if _is_plain_byte_pair_encoding(config)
            else None
        )
        self._byte_classes = _byte_classes(
            "".join(token["content"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into concatenated token ids and offsets (each text's start, then the final end)."""
        if self._merger is None:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, text_offsets = flatten_text_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets, self._byte_classes)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        is_plain = np.asarray(
            pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN), bool
        )
        plain_words = words.dictionary.filter(is_plain)
        other_words = words.dictionary.filter(~is_plain)
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        encoded = pa.concat_arrays(
            [self._merge_each(plain_words), self._encode_each(other_words)]
        ).take(positions[words.indices])
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        lines = (
            flatten_text_bytes(pc.binary_join_element_wise(words, "\n", ""))[0]
            .tobytes()
            .decode()
        )
        ids = self._merger.encode_to_numpy(lines, disallowed_special=())
        line_ends = np.flatnonzero(ids == self._merger.encode_single_token("\n"))
        return pa.ListArray.from_arrays(
            np.append(0, line_ends - np.arange(len(line_ends))),
            np.delete(ids, line_ends),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = [np.empty(0, np.uint32)]
        lengths = []
        for start in range(0, len(raw_texts), _TEXTS_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in raw_texts[start : start + _TEXTS_PER_CALL]
            ]
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    decoded, add_special_tokens=False
                )
            ]
            lengths.extend(map(len, encoded))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
        )


def _is_plain_byte_pair_encoding(config: dict) -> bool:
    """Return whether the config applies byte-level BPE to unmodified words and assigns token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return False
    if (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    ):
        return False
    if any(
        token["lstrip"] or token["rstrip"] or token["content"].strip().isalpha()
        for token in config["added_tokens"]
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _build_line_encoding(vocabulary: dict[str, int]) -> Encoding:
    """Build a `tiktoken` encoding that treats each line as one word.

    Byte-level vocabularies represent spaces and non-printable bytes as code points starting at 256.
    """
    escaped_bytes = [
        value
        for value in range(256)
        if chr(value) == " " or not chr(value).isprintable()
    ]
    code_point_to_byte = dict(enumerate(escaped_bytes, 256))
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return Encoding(
        "lines", pat_str="[^\n]+|\n", mergeable_ranks=ranks, special_tokens={}
    )


def _byte_classes(reserved_chars: str) -> bytes:
    """Build the byte-to-class lookup table. Characters reserved for added tokens are never treated as delimiters."""
    classes = dict.fromkeys(
        string.digits + string.punctuation, _VISIBLE
    ) | dict.fromkeys(string.ascii_letters, _LETTER)
    classes |= dict.fromkeys(set(string.punctuation) - set(reserved_chars), _MARK)
    classes |= dict.fromkeys(set(string.whitespace) - set(reserved_chars), _SPACE)
    return bytes(classes.get(chr(value), _OTHER) for value in range(256))


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: bytes
) -> np.ndarray:
    """Return the offsets of text and line starts, punctuation after a letter, and whitespace after a visible character.

    A whitespace run is tokenized as a whole, so it is never split. Two-byte characters from U+00C0 up are
    never whitespace.
    """
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    previous, current = classes[1:-1], classes[2:]
    follows_visible = (previous >= _VISIBLE) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    starts_line = (
        (current == _LETTER)
        & (previous == _SPACE)
        & (data[1:-1] == ord("\n"))
        & (classes[:-2] >= _VISIBLE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2 : len(data)] = (
        ((current == _SPACE) & follows_visible)
        | ((current == _MARK) & (previous == _LETTER))
        | starts_line
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
