"""Tokenize texts and split the token ids into chunks that fit a training sequence.

Token ids are serialized as little-endian uint32, the layout that data loaders memory-map.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from mergeproof.functions.names import column
from mergeproof.llm.text import limit_arrow_batch_size, null_to_empty

TOKEN = np.dtype("<u4")
_PIECE = "start long, length long, ids binary, doc_tokens long"
_TEXTS_AT_ONCE = 256
_WORDS_AT_ONCE = 128
# Each distinct word is encoded once per buffer of roughly this much text. A larger buffer is
# faster but uses more memory.
_RUN_BYTES = 32 * 1024 * 1024
_MARK = "~"
_PROBE = "It's 12\tWords,  Straße\r\n\n(élan) don't.\v"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into chunks of up to ``max_tokens``.

    Each chunk has ``doc_id``, its token ``ids``, their ``start`` and ``length``, and
    ``doc_tokens``. A null or empty text yields only ``eos_token_id``. Each row is chunked
    independently, regardless of its id.

    ``tokenizer_path`` is a ``tokenizers`` library file and only needs to be readable on the driver.
    If the tokenizer discards whitespace, ``by_word`` produces the same ids several times faster by
    encoding each distinct word once across many texts.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        probe = [pa.array([_PROBE])]
        ids_by_text, ids_by_word = (
            next(tokenize(_load_tokenizer(tokenizer_json), probe))
            for tokenize in (_tokenize_by_text, _tokenize_by_word)
        )
        if not np.array_equal(ids_by_text, ids_by_word):
            raise ValueError(
                f"{tokenizer_path} encodes white space, so it can't work by word"
            )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encode = _tokenize_by_word if by_word else _tokenize_by_text

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        doc_ids = deque()

        def iter_text_slices() -> Iterator[pa.Array]:
            for batch in batches:
                for offset in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                    batch_slice = batch.slice(offset, _TEXTS_AT_ONCE)
                    # Copy the ids, because a view would keep the batch's texts in memory.
                    doc_ids.append(pa.concat_arrays([batch_slice["doc_id"]]))
                    yield batch_slice["text"]

        for encoded in encode(
            _load_tokenizer(tokenizer_broadcast.value), iter_text_slices()
        ):
            ids_with_eos = [np.append(ids, TOKEN.type(eos_token_id)) for ids in encoded]
            yield _split_into_chunks(doc_ids.popleft(), ids_with_eos, max_tokens)
        _release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    text = F.make_valid_utf8(null_to_empty(column(text_column)))
    texts = docs.select(column(id_column).alias("doc_id"), text.alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE)])
    return texts.mapInArrow(tokenize_partition, schema)


def _release_memory() -> None:
    """Release unused Arrow memory so it doesn't carry over to later tasks on a reused worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, TOKEN
    )


def _tokenize_by_text(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[list[np.ndarray]]:
    """Yield one list per slice, containing the token ids of each text."""
    return ([_encode(tokenizer, text.as_py()) for text in texts] for texts in slices)


def _tokenize_by_word(
    tokenizer: Tokenizer, slices: Iterable[pa.Array]
) -> Iterator[list[np.ndarray]]:
    """Tokenize like ``_tokenize_by_text``, but buffer slices as dictionary-encoded words."""
    buffer, buffered_bytes = [], 0
    for texts in slices:
        buffer.append(_dictionary_encode_words(texts))
        buffered_bytes += texts.nbytes
        if buffered_bytes >= _RUN_BYTES:
            yield from _encode_buffered_slices(tokenizer, buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _encode_buffered_slices(tokenizer, buffer)


def _encode_buffered_slices(
    tokenizer: Tokenizer, run: list[tuple]
) -> Iterator[list[np.ndarray]]:
    _release_memory()
    unified_words = pa.chunked_array(
        [words.dictionary for _, words in run]
    ).dictionary_encode()
    _release_memory()
    ids_by_word = _encode_words(tokenizer, unified_words.chunk(0).dictionary)
    for (text_offsets, words), slice_words in zip(
        run, unified_words.chunks, strict=True
    ):
        encoded = ids_by_word.take(slice_words.indices.take(words.indices))
        yield np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets[1:-1]]
        )


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts into words and return per-text offsets and the dictionary-encoded words."""
    words = pc.ascii_split_whitespace(texts)
    return words.offsets.to_numpy(), pc.dictionary_encode(words.values)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word."""
    separator_ids = _encode(tokenizer, _MARK)
    batches = (
        words[start : start + _WORDS_AT_ONCE]
        for start in range(0, len(words), _WORDS_AT_ONCE)
    )
    ids, lengths = zip(
        *[_encode_word_batch(tokenizer, batch, separator_ids) for batch in batches]
    )
    offsets = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _encode_word_batch(
    tokenizer: Tokenizer, batch: pa.Array, separator_ids: np.ndarray
) -> tuple:
    """Return the concatenated token ids of a batch of words and the token count of each word.

    The words are encoded in one call with a separator after each. Falls back to encoding them
    individually if the separator is not a single token or a word contains its id.
    """
    words = batch.to_numpy(zero_copy_only=False)
    ids = _encode(tokenizer, f" {_MARK} ".join([*words, ""]))
    word_ends = (
        np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
    )
    if len(word_ends) == len(words):
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
    ids_by_word = [_encode(tokenizer, word) for word in words]
    return np.concatenate(ids_by_word), [len(token_ids) for token_ids in ids_by_word]


def _split_into_chunks(
    doc_ids: pa.Array, encoded: list[np.ndarray], max_tokens: int
) -> pa.RecordBatch:
    chunks = [
        (
            row_index,
            start,
            len(chunk := ids[start : start + max_tokens]),
            chunk.tobytes(),
            len(ids),
        )
        for row_index, ids in enumerate(encoded)
        for start in range(0, len(ids), max_tokens)
    ]
    row_indices, *values = map(pa.array, zip(*chunks))
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    return pa.record_batch([doc_ids.take(row_indices), *values], names)
