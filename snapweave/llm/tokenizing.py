"""Encode texts to the exact token ids defined by a ``tokenizers`` file, adding no special tokens.

Calling ``tokenizers`` on whole texts works for any file, but runs at about 1 MB/s. Plain
byte-level BPE never merges across the start of whitespace, which allows a fast path: split texts
there, encode each distinct fragment once, and use the faster ``tiktoken`` for eligible fragments.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from snapweave.llm.words import (
    sizes_to_offsets,
    release_memory,
    text_slices,
    utf8_bytes,
)

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that represent themselves in the vocabulary. The rest map to code points from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Fast-path fragments start with whitespace and end with a visible character, so concatenation does
# not change their tokens. They contain only characters known to both libraries' Unicode tables.
_VISIBLE = r"\pL\pM\pN\pP\pS"
_FAST_PATH_PATTERN = rf"^\s[\s{_VISIBLE}]*[{_VISIBLE}]$"
_MAX_FAST_PATH_LENGTH = 1024


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether merging by token id is guaranteed to match the tokenizer's merge list.

    This holds if the merges are ordered by the ids they produce and every token encodes to itself,
    because each token can then be formed from only one pair.
    """
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or not expected_pre_tokenizer.items() <= pre_tokenizer.items()
        or any(model[option] for option in unsupported_options)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(token["content"].split() != [token["content"]] for token in added_tokens)
    ):
        return False
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    base_tokens = (
        model["vocab"].keys()
        - set(merged_tokens)
        - {token["content"] for token in added_tokens}
    )
    return (
        len(base_tokens) == 256
        and ids == sorted(set(ids))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def _ids_by_bytes(tokenizer: Tokenizer) -> dict[bytes, int]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }


def _split_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts where ASCII whitespace follows a character known not to be whitespace.

    Returns the dictionary-encoded fragments and the offsets that delimit each text's fragments.
    """
    chunks, counts = [], []
    for batch in text_slices(texts):
        data, offsets = utf8_bytes(texts[batch])
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        after_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
        after_two_byte_char = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = is_space[2:] & (after_ascii | after_two_byte_char)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks.append(
            pa.StringArray.from_buffers(
                len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
            )
        )
        counts.append(np.diff(np.searchsorted(boundaries, offsets)))
    fragments = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    return fragments, sizes_to_offsets(np.concatenate(counts))


@dataclass(frozen=True)
class TextEncoder:
    """Encoder that holds a tokenizer file's contents, so they are serialized in the task closure."""

    definition: str
    ids_by_bytes: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        return cls(
            definition,
            _ids_by_bytes(tokenizer) if _is_plain_byte_bpe(tokenizer) else None,
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without truncation or padding."""
        if self.ids_by_bytes is None or not len(texts):
            yield from _encode_individually(texts, self._tokenizer())
            return
        fragments, offsets = _split_fragments(texts)
        release_memory()
        encoded = self._encode_fragments(fragments.dictionary)
        release_memory()
        for start, end in pairwise(offsets.tolist()):
            yield encoded.take(fragments.indices[start:end]).values.to_numpy()

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        is_fast_path, fallback_ids = self._set_aside(fragments)
        indices = (
            np.where(
                is_fast_path,
                np.cumsum(is_fast_path),
                is_fast_path.sum() + np.cumsum(~is_fast_path),
            )
            - 1
        )
        return pa.concat_arrays(
            [*self._joined(fragments.filter(is_fast_path)), fallback_ids]
        ).take(indices)

    def _set_aside(self, fragments: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the fast-path fragments, and the rest encoded with ``tokenizers``."""
        tokenizer = self._tokenizer()
        is_short = pc.less_equal(pc.binary_length(fragments), _MAX_FAST_PATH_LENGTH)
        is_fast_path = pc.and_(
            is_short, pc.match_substring_regex(fragments, _FAST_PATH_PATTERN)
        )
        for added_token in tokenizer.get_added_tokens_decoder().values():
            is_fast_path = pc.and_not(
                is_fast_path, pc.match_substring(fragments, added_token.content)
            )
        fallback_ids = _encode_individually(
            fragments.filter(pc.invert(is_fast_path)), tokenizer
        )
        return np.asarray(is_fast_path), pa.array(fallback_ids, pa.list_(pa.uint32()))

    def _joined(self, fragments: pa.Array) -> list[pa.ListArray]:
        """Encode fast-path fragments in concatenated batches, then split by token byte lengths."""
        ranks = self.ids_by_bytes
        encoding = tiktoken.Encoding(
            "fragments",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        encoded_batches = []
        for batch in text_slices(fragments):
            data, offsets = utf8_bytes(fragments[batch])
            ids = encoding.encode_to_numpy(
                data.tobytes().decode(), disallowed_special=()
            )
            starts = np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
            encoded_batches.append(pa.ListArray.from_arrays(starts, ids))
        return encoded_batches


def _encode_individually(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )
