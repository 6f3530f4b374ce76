"""Batch tokenization with a `tokenizers` file, encoding each distinct word once per batch."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cardlake.llm.batches import from_byte_buffer, counts_to_offsets, to_byte_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")

# The split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE_BYTE = 0x20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# New Unicode versions add letters at or above this lead byte, so libraries may disagree on them.
_MIN_AMBIGUOUS_LEAD_BYTE = 0xE0
_MAX_PLAIN_FRAGMENT_LENGTH = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def build_merge_ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map token bytes to ids if merging by lowest id matches the tokenizer; otherwise return {}.

    This holds for a plain byte-level BPE whose ids increase in merge order, and whose merges encode
    each token's bytes as that single token.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("dropout")
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return {}
    byte_decoder = _build_byte_decoder()
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = {
        token: model["vocab"].get(token) for token in [*byte_decoder, *merged_tokens]
    }
    if (
        None in ids.values()
        or merged_tokens != sorted(merged_tokens, key=ids.get)
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in merged_tokens)
    ):
        return {}
    return {
        bytes(map(byte_decoder.get, token)): token_id for token, token_id in ids.items()
    }


class BatchEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, but faster.

    A byte-level pre-tokenizer always splits before a space that is followed by non-whitespace.
    Texts are split at those points, and each distinct fragment is encoded once: plain words by
    tiktoken with the ranks from `build_merge_ranks`, and the rest by the tokenizer itself. If
    `ranks` is empty, the tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, ranks: dict[bytes, int]):
        self._tokenizer = tokenizer
        added_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        all_bytes = np.arange(256)
        self._opens_fragment = (all_bytes > _SPACE_BYTE) & bool(ranks)
        self._opens_fragment[[*_UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False
        self._is_unusual = (all_bytes >= _MIN_AMBIGUOUS_LEAD_BYTE) | np.isin(
            all_bytes, added_lead_bytes
        )
        if ranks:
            self._merger = tiktoken.Encoding(
                "ranks",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == _SPACE_BYTE)
        return spaces[self._opens_fragment[data[spaces + 1]]]

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(fragments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_plain = (sizes > 1) & (sizes <= _MAX_PLAIN_FRAGMENT_LENGTH)
        is_plain &= np.isin(starts, self._word_starts(data), kind="table")
        fallback_positions = np.flatnonzero(self._is_unusual[data])
        is_plain[np.searchsorted(starts, fallback_positions, "right") - 1] = False
        encoded = [self._tokenize(fragments.filter(~is_plain))]
        if is_plain.any():
            encoded.append(self._merge(fragments.filter(is_plain)))
        positions = np.where(
            is_plain, len(encoded[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return pa.concat_arrays(encoded).take(positions - 1)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode all words in one tiktoken call, which is safe as each starts at a split point."""
        data, offsets = to_byte_buffer(words)
        ids = self._merger.encode_to_numpy(data.tobytes().decode()).astype(
            TOKEN_ID_DTYPE
        )
        id_offsets = np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        return from_byte_buffer(ids, id_offsets * TOKEN_ID_DTYPE.itemsize)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(fragment.decode(), add_special_tokens=False)
            for fragment in fragments.to_pylist()
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 is unchanged, the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if byte != _SPACE_BYTE and chr(byte).isprintable()
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
