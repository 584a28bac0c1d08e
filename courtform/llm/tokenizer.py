"""Batch text tokenization using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from courtform.llm.batches import (
    map_words,
    python_values,
    word_boundary_mask,
    get_utf8_buffers,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The byte-level pre-tokenizer's split regex, and the bytes that map to themselves in its tokens.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_BULK_WORD_LENGTH = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class Encoder:
    """Batch encoder that matches `tokenizers` with ``add_special_tokens=False``.

    By default, a special token that appears literally in a text is encoded as its special id. With
    ``names_as_text`` it is encoded as plain text, so documents cannot inject control tokens.

    A plain byte-level BPE never merges across the space before a word, so each distinct word in a
    batch is encoded only once. All but very long words go through `tiktoken` with the same merge
    ranks, which yields the same ids several times faster. Other tokenizers encode full texts.

    The file is read eagerly. Each task initializes the two libraries' encoders lazily.
    """

    def __init__(self, path: str, names_as_text: bool = False):
        self._definition = Path(path).read_bytes()
        config = json.loads(self._definition)
        self._ranks = _extract_byte_ranks(config)
        self._names_as_text = names_as_text
        self._names = [token["content"] for token in config.get("added_tokens", ())]
        self._tokenizer = self._bulk = None
        if self._ranks:
            self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int32)
            self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        if not self._ranks:
            return pa.array(
                map(self._encode_whole, python_values(texts)), _TOKEN_IDS_TYPE
            )
        is_plain = np.ones(len(texts), bool)
        for special_token in () if self._names_as_text else self._names:
            is_plain &= pc.find_substring(texts, special_token).to_numpy() < 0
        fallback_ids = map(self._encode_whole, python_values(texts.filter(~is_plain)))
        return _merge_in_order(
            is_plain,
            map_words(texts.filter(is_plain), self._encode_words),
            fallback_ids,
        )

    def _encode_whole(self, text: str) -> list[int]:
        if not self._tokenizer:
            self._tokenizer = Tokenizer.from_buffer(self._definition)
            self._tokenizer.encode_special_tokens = self._names_as_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        self._bulk = self._bulk or tiktoken.Encoding(
            "bulk",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        utf8, byte_offsets = get_utf8_buffers(words)
        lengths = np.diff(byte_offsets)
        is_batchable = word_boundary_mask(utf8)[byte_offsets[:-1]]
        is_batchable &= (lengths > 1) & (lengths <= _MAX_BULK_WORD_LENGTH)

        # These words never merge when concatenated, so token lengths recover the word boundaries.
        bulk_utf8, word_offsets = get_utf8_buffers(words.filter(is_batchable))
        ids = self._bulk.encode_to_numpy(
            bulk_utf8.tobytes().decode(), disallowed_special=()
        )
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_offsets, "right"
        )
        bulk_ids = pa.LargeListArray.from_arrays(
            token_offsets, pa.array(ids, pa.uint32())
        )

        fallback_ids = map(
            self._encode_alone, python_values(words.filter(~is_batchable))
        )
        return _merge_in_order(is_batchable, bulk_ids, fallback_ids)

    def _encode_alone(self, word: str) -> list[int]:
        is_long = len(word) > _MAX_BULK_WORD_LENGTH
        return self._encode_whole(word) if is_long else self._bulk.encode_ordinary(word)


def _merge_in_order(
    is_bulk: np.ndarray, bulk_ids: pa.Array, fallback_ids: Iterable[list[int]]
) -> pa.Array:
    """Merge token id lists back into input order. ``is_bulk`` marks those from ``bulk_ids``."""
    positions = np.where(is_bulk, is_bulk.cumsum(), len(bulk_ids) + (~is_bulk).cumsum())
    return pa.concat_arrays([bulk_ids, pa.array(fallback_ids, _TOKEN_IDS_TYPE)]).take(
        positions - 1
    )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token ranks of a plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    if not is_plain_bpe:
        return None
    vocabulary = model["vocab"]
    merge_ids = [
        vocabulary["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)) or len(vocabulary) != 256 + len(merge_ids):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in vocabulary.items()
    }
