"""Fast, exact tokenization that caches token ids so each distinct word is encoded once per worker.

Texts are split into *segments* wherever whitespace follows a non-whitespace character. Pre-tokenizers that
split on whitespace, such as those of byte-level and word-level BPE vocabularies, never cross these
boundaries, so the token ids of a text are the concatenated ids of its segments.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from casechatter.llm.batches import get_string_buffers
from casechatter.storage.folders import Folder

_MAX_TOKENIZER_FILE_BYTES = 64 << 20
_CACHE_BYTES = 48 << 20
_SEGMENTS_PER_CALL = 10_000
_PROBE_TEXT = "It's  two words,\n\n then\t12 more \u00a0 \u3000 (¿ÄÖ?) .\r\nEnd "


class EncodedSegments(NamedTuple):
    """Segments and their token ``ids``. Text ``i`` consists of ``strings[offsets[i]:offsets[i + 1]]``."""

    strings: pa.Array
    ids: pa.ListArray
    offsets: np.ndarray


class CachingEncoder:
    """A tokenizer with a size-bounded segment cache. Special tokens in the input are encoded as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            self.encode(pa.array([_PROBE_TEXT])).ids.flatten().to_pylist()
            != expected_ids
        ):
            raise ValueError(
                "This tokenizer's tokens reach across white space, so words cannot be encoded alone"
            )

    def encode(self, texts: pa.Array) -> EncodedSegments:
        while self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache: the segments seen first tend to be the most frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        segments, offsets = _split_into_segments(texts)
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        batch_starts = range(num_cached, len(dict_array.dictionary), _SEGMENTS_PER_CALL)
        new_ids = [
            self._tokenize(dict_array.dictionary.slice(start, _SEGMENTS_PER_CALL))
            for start in batch_starts
        ]
        self._known, self._known_ids = dict_array.dictionary, pa.concat_arrays(
            [self._known_ids, *new_ids]
        )
        return EncodedSegments(
            segments, self._known_ids.take(dict_array.indices[num_cached:]), offsets
        )

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        inputs = segments.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the local directory in ``TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file of at most 64 MB, so executors do not need a local copy."""
    file = Folder(spark, path)
    if file.size() > _MAX_TOKENIZER_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(file.read_text())


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, cached across tasks. It runs single-threaded on the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and the offsets that delimit each text's segments."""
    data, text_offsets = get_string_buffers(texts)
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(space_positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3. Skipping a boundary is always safe.
    follows_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~follows_space]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)
