"""Executor-side tokenization of documents into pieces that fit a training sequence."""

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from ordertide.llm.arrays import (
    bounds_of,
    to_binary_array,
    ranges,
    from_binary_array,
    get_row_indices,
    run_bounds,
)
from ordertide.llm.batches import split_text_blocks

# Bytes of text within which fragments are deduplicated, and approximate bytes per tokenizer call.
_SHARING_BYTES = 8 << 20
_RUN_BYTES = 1 << 10


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    docs: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    sequence_length: int,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text, append `eos_id`, and split it so that all pieces but the first are full."""
    encoder = FragmentEncoder(tokenizer)
    for block in (
        batch[x]
        for batch in docs
        for x in split_text_blocks(batch["text"], _SHARING_BYTES)
    ):
        for rows, ids, bounds in encoder.encode(block["text"]):
            with_eos = np.insert(ids, bounds[1:], eos_id), bounds + np.arange(
                len(bounds)
            )
            yield _build_piece_batch(block["doc_id"][rows], *with_eos, sequence_length)
        # Arrow's pool would otherwise retain the freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


class FragmentEncoder:
    """Produces the tokenizer's exact ids several times faster by encoding each distinct fragment once.

    Texts are split only where a byte-level pre-tokenizer is guaranteed to split them too. For any
    other kind of tokenizer, each text is a single fragment.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._may_cut = _is_plain_byte_level(tokenizer)
        self._token_bytes = _token_bytes(tokenizer) if self._may_cut else None

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each block's row slice, token ids and row bounds. No special tokens are added."""
        blocks = list(split_text_blocks(texts))
        if not self._may_cut:
            yield from (
                (rows, *self._encode_each(*from_binary_array(texts[rows])))
                for rows in blocks
            )
            return
        fragments, text_bounds = zip(
            *(_split_into_fragments(texts[rows]) for rows in blocks), strict=True
        )
        block_bounds = bounds_of(list(map(len, fragments)))
        fragments = pa.concat_arrays(fragments).dictionary_encode()
        token_ids, offsets = self._encode_distinct(
            *from_binary_array(fragments.dictionary)
        )
        sizes = np.diff(offsets)
        indices_per_block = np.split(fragments.indices.to_numpy(), block_bounds[1:-1])
        for rows, indices, bounds in zip(
            blocks, indices_per_block, text_bounds, strict=True
        ):
            counts = sizes.take(indices)
            yield rows, token_ids[ranges(offsets.take(indices), counts)], bounds_of(
                counts
            )[bounds]

    def _encode_distinct(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode fragments in runs, concatenating them only where the tokenizer will split again."""
        is_safe = np.isin(bounds, _fragment_bounds(data, bounds[[0, -1]]), kind="table")
        is_safe[:-1] &= np.diff(bounds) > 1
        runs = np.union1d(
            bounds[~is_safe], bounds[run_bounds(bounds[:-1] // _RUN_BYTES)]
        )
        ids, _ = self._encode_each(data, runs)
        return ids, np.searchsorted(bounds_of(self._token_bytes[ids]), bounds)

    def _encode_each(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw, ids, ends = data.tobytes(), array("I"), [0]
        for start, end in pairwise(bounds.tolist()):
            text = raw[start:end].decode()
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            ends.append(len(ids))
        return np.array(ids, "<u4"), np.array(ends)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token by id. Byte-level tokens use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        n: len(x.content.encode())
        for n, x in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            x.lstrip or x.rstrip or set(x.content) & set(" \n.,") for x in added_tokens
        )
    )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_bounds = from_binary_array(texts)
    split_points = _fragment_bounds(data, text_bounds)
    return to_binary_array(data, split_points), np.searchsorted(
        split_points, text_bounds
    )


def _fragment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the texts can safely be split.

    Only adjacent ASCII characters are considered, as others may be letters, punctuation or spaces.
    """
    raw = data.tobytes()

    def match_bytes(characters: str) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(chr(i) in characters for i in range(256))), bool
        )

    is_alnum = match_bytes(ascii_letters + digits)
    is_punct = match_bytes(punctuation)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_alnum[1:]
    is_boundary[text_bounds - 1] = False
    is_boundary[1:-1] |= (is_alnum[:-1] & match_bytes(" \n.,")[1:]) | (
        is_punct[:-1] & match_bytes(" \n")[1:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(bounds) // sequence_length)
    doc_idx = get_row_indices(bounds_of(piece_counts))
    piece_idx = ranges(0, piece_counts)
    piece_bounds = np.concatenate(
        (
            [0],
            bounds[doc_idx + 1]
            - (piece_counts[doc_idx] - 1 - piece_idx) * sequence_length,
        )
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_bounds[:-1] - bounds[doc_idx],
        "length": np.diff(piece_bounds),
        "ids_crc32": [crc32(ids[start:end]) for start, end in pairwise(piece_bounds)],
        "ids": to_binary_array(ids, piece_bounds * ids.itemsize).cast(pa.binary()),
    }
    return pa.record_batch(columns)
