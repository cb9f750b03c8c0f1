"""Tokenization with a ``tokenizers`` vocabulary file, caching token ids per distinct word.

Most words in a corpus are repeats. Texts are split at boundaries the tokenizer would use anyway, and the token
ids of each piece are cached. If the tokenizer merges across those boundaries, it receives whole texts instead.
"""

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scoreatlas.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)
from scoreatlas.llm.words import Spans, hash_spans, in_range

# In a DataFrame, token ids are packed into one binary value of little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

# Words are cached by 64-bit hash, one per slot, with their token ids in a shared pool: about 100 MB in total.
_ENTRY_DTYPE = np.dtype([("hash", np.uint64), ("start", np.int32), ("size", np.int32)])
_TABLE_SLOTS = 1 << 22
_POOL_IDS = 1 << 23
_PUNCTUATION = "!#$%&)*,.:;?"
# Covers every kind of boundary at which texts are split.
_SAMPLE_TEXT = " It's a test,\tof  words.\n\nAnd 1,234.5 more...\r\n ΟΔΟΣ. é, e\u0301\xa0 \u3000\n中文 'll.'s (x)\n\n "
_SAMPLE_TEXT += "word".join(f" {_PUNCTUATION} ")

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that end the UTF-8 encoding of any of ``characters``."""
    is_suffix = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        is_suffix[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return is_suffix


class Encoder:
    """Encodes texts without adding special tokens. Special-token strings in the input are treated as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._forget()
        self._space_endings = _build_suffix_table(
            filter(str.isspace, map(chr, range(0x3001)))
        )
        # Only one- and two-byte characters can be identified as letters from their last two bytes.
        self._letter_endings = _build_suffix_table(
            filter(str.isalpha, map(chr, range(0x800)))
        )
        self.by_word = True
        self.by_word = (
            self.encode(pa.array([_SAMPLE_TEXT]), 0)[0][:-1].tolist()
            == self._tokenize([_SAMPLE_TEXT])[0].tolist()
        )

    def _forget(self) -> None:
        self._table, self._pool = np.zeros(_TABLE_SLOTS, _ENTRY_DTYPE), array("I")

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, where whitespace begins, and between a letter and punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
        is_boundary[spaces + 2] = ~self._space_endings[data[spaces], data[spaces + 1]]
        punctuation = np.flatnonzero(in_range(data[2:], "!", "?"))
        punctuation = punctuation[
            np.isin(data[punctuation + 2], list(_PUNCTUATION.encode()))
        ]
        is_boundary[punctuation + 2] = self._letter_endings[
            data[punctuation], data[punctuation + 1]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, words: list[str]) -> tuple[array, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        ids, sizes = array("I"), []
        for batch in batched(words, 32):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                sizes.append(len(encoding))
        return ids, np.array(sizes, np.int64)

    def _look_up(self, data: np.ndarray, words: Spans) -> np.ndarray:
        """Return each word's cache entry, which locates its ids in the pool. Misses are tokenized and cached."""
        if len(self._pool) > _POOL_IDS:
            self._forget()
        hashes = hash_spans(data, words)
        entries = self._table.take(hashes.view(np.int64) & _TABLE_SLOTS - 1)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        word_strings = to_binary(data, np.append(words.starts, len(data))).view(
            pa.string()
        )
        ids, sizes = self._tokenize(
            word_strings.take(unique_misses).to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = np.rec.fromarrays(
            (
                hashes[unique_misses],
                len(self._pool) + sizes_to_offsets(sizes)[:-1],
                sizes,
            ),
            _ENTRY_DTYPE,
        )
        self._pool.extend(ids)
        self._table[hashes[unique_misses] % _TABLE_SLOTS], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        data, offsets = from_binary(texts)
        boundaries = self._cuts(data, offsets) if self.by_word else np.unique(offsets)
        words = Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )
        entries = self._look_up(data, words)
        ids = np.asarray(self._pool, ID_DTYPE)[
            concat_ranges(entries["start"], entries["size"])
        ]
        offsets = sizes_to_offsets(entries["size"])[words.offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def make_task_encoder(spark: SparkSession, tokenizer: str, end_id: int) -> EncodeFn:
    """Wrap :meth:`Encoder.encode` for use in tasks. The ``tokenizer`` file only needs to exist on the driver."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"].encode(texts, end_id)

    return encode


def get_max_token_id(tokenizer: str) -> int:
    """Return the largest token id in a vocabulary file."""
    return max(Tokenizer.from_file(tokenizer).get_vocab().values())
