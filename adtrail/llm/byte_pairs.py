"""Byte-level BPE: whole texts to token ids and back, with the tiktoken library.

The vocabulary is a local rank file; nothing is trained or fetched.  Ids are
kept as little-endian unsigned 32-bit integers in a binary column, a third of
the size of an array of longs and the form that training files use.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adtrail.llm.rows import with_result

#: How text is split before pairs are merged; tokens never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as ``\\s`` in the split pattern has it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters encoded at a time, and the white space that the library's own splitting can't take in one run.
_PART, _LONG_RUN = 1 << 16, 1 << 18
_BEFORE_SPACE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_SPACES = re.compile(f"[{_SPACE}]{{{_LONG_RUN},}}")

ENCODED = T.StructType([T.StructField("n_tokens", T.LongType(), False), T.StructField("ids", T.BinaryType(), False)])
DECODED = T.StructType([T.StructField("bytes", T.BinaryType(), False)])


def default_rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its rank per line), once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _parts(text: str, start: int, end: int) -> Iterator[str]:
    """``text[start:end]`` cut before white space that follows a word, where no match of the pattern crosses."""
    while end - start > _PART:
        cut = _BEFORE_SPACE.search(text, start + _PART, end)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:end]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text of any length, the same as of the text in one piece."""
    if len(text) <= _PART:
        return encoding.encode_to_numpy(text, disallowed_special=()) if text else np.zeros(0, np.uint32)
    found, start = [], 0
    for run in _SPACES.finditer(text):
        # A run of white space is one match, but for its last character if a word follows.
        end = run.end() - (run.end() < len(text))
        found += [encoding.encode_to_numpy(part, disallowed_special=()) for part in _parts(text, start, run.start())]
        found.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        start = end
    found += [encoding.encode_to_numpy(part, disallowed_special=()) for part in _parts(text, start, len(text))]
    return np.concatenate(found)


def encode_texts(df: DataFrame, rank_file: str | None = None, text: str = "text", name: str = "tokens") -> DataFrame:
    """``df`` with a struct ``name``: ``n_tokens`` and ``ids`` of the whole text, without special tokens.

    NULL texts are encoded as empty ones, with no ids.  Rows are encoded alone,
    so repeated rows get equal ids.  The rank file must be readable under the
    same path on every executor.
    """
    rank_file = rank_file or default_rank_file()

    def compute(texts: pa.Array) -> list:
        encoding = load_encoding(rank_file)
        ids = [encode_text(encoding, t or "") for t in texts.to_pylist()]
        return [[len(i) for i in ids], pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())]

    return with_result(df, name, ENCODED, text, compute)


def decode_ids(df: DataFrame, rank_file: str | None = None, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``df`` with a struct ``name`` holding the ``bytes`` that the ids stand for.

    Ids may end inside a character, so bytes are given, not text.  NULL and
    empty ids give no bytes.
    """
    rank_file = rank_file or default_rank_file()

    def compute(column: pa.Array) -> list:
        encoding = load_encoding(rank_file)
        return [pa.array([encoding.decode_bytes(np.frombuffer(i or b"", "<u4")) for i in column.to_pylist()], pa.binary())]

    return with_result(df, name, DECODED, ids, compute)
