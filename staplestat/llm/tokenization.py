"""Encode full texts as token ids using a `tokenizers` file.

A byte-level BPE tokenizer never merges across word boundaries, so texts are split into chunks at those boundaries
and each task only tokenizes the chunks missing from its cache. This yields the same ids at a fifth of the cost.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staplestat.llm.words import prefix_sums, split_batches

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_BYTES = 128 << 20
_BYTES_PER_CACHED_CHUNK = 128
_CHUNKS_PER_CALL = 256

# Characters that start a new chunk when they follow a word.
_SPACES, _STOPS = b" \n", b".,"


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is a plain byte-level BPE, for which `_word_boundary_mask` is valid."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    options = (
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "unk_token",
        )
    )
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & {*_SPACES, *_STOPS}
        for token in config["added_tokens"]
    )
    is_plain = not (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or any(options)
        or may_cross_boundary
    )
    return is_byte_level and model.get("type") == "BPE" and is_plain


def _word_boundary_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over the byte offsets of UTF-8 `text`, including the end offset."""
    padded = np.concatenate([np.zeros(3, np.uint8), text, np.zeros(1, np.uint8)])
    prev3, prev2, prev1, current = (
        padded[shift : shift + len(text) + 1] for shift in range(4)
    )
    # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    follows_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_space, is_punctuation = (
        np.any([current == code for code in codes], axis=0)
        for codes in (_SPACES, _STOPS)
    )
    return (follows_visible & is_space) | (follows_letter & is_punctuation)


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a large binary or large string array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Per-task tokenizer with a bounded cache of encoded chunks."""

    def __init__(self, tokenizer_json: str, by_words: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_words = by_words
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

        # A byte-level vocabulary represents each byte as one character, whereas added tokens are stored verbatim.
        lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.token_bytes = np.bincount(list(lengths), list(lengths.values())).astype(
            np.int64
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as packed bytes. Null text produces no ids."""
        texts = texts.fill_null("").cast(pa.large_binary())
        if not self.by_words:
            return pa.array(
                [ids.tobytes() for ids in self._ask(texts)], pa.large_binary()
            )
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = _to_binary_array(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        if cache_misses := [
            chunk for chunk in unique_chunks if chunk not in self.known
        ]:
            self._learn(cache_misses)
        ids, id_offsets = _to_bytes_and_offsets(
            pa.array(map(self.known.get, unique_chunks), pa.large_binary()).take(
                chunks.indices
            )
        )
        return _to_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _ask(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.view(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    def _learn(self, chunks: list[bytes]) -> None:
        """Tokenize and cache `chunks`, concatenating those that meet at a word boundary to reduce call overhead."""
        data, chunk_offsets = _to_bytes_and_offsets(pa.array(chunks, pa.large_binary()))
        should_split = ~_word_boundary_mask(data)[chunk_offsets]
        should_split[::_CHUNKS_PER_CALL] = True
        ids = np.concatenate(
            self._ask(_to_binary_array(data, chunk_offsets[should_split]))
        )
        id_offsets = (
            np.searchsorted(prefix_sums(self.token_bytes[ids]), chunk_offsets)
            * ID_TYPE.itemsize
        )
        self.known.update(
            zip(
                chunks, _to_binary_array(ids, id_offsets).to_numpy(zero_copy_only=False)
            )
        )
        self.known_bytes += (
            data.nbytes + ids.nbytes + _BYTES_PER_CACHED_CHUNK * len(chunks)
        )


def tokenize(
    docs: DataFrame,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row's full `text` and append `eos_token_id`, returning `doc_id`, `ids` and `loss_mask`.

    For instruction data, `prompt` names a column whose tokens are prepended and excluded from the loss; `loss_mask`
    then holds one byte (0 or 1) per id. Otherwise the mask is null, meaning all tokens contribute to the loss. The
    tokenizer file is read on the driver and broadcast to the executors. The tokenizer adds no special tokens, but
    recognizes any that appear in the text.

    Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and duplicate rows are preserved. Other
    columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path or resolve_tokenizer_path()).read_text("utf-8")
    by_words = _is_byte_level_bpe(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value, by_words)
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]).cast(pa.binary()), eos_bytes, b""
            )
            mask = pa.nulls(len(batch), pa.binary())
            if prompt:
                parts = encoder.encode(batch["prompt"]).cast(pa.binary()), ids
                lengths = (
                    pc.divide(pc.binary_length(part), ID_TYPE.itemsize)
                    for part in parts
                )
                mask = pc.binary_join_element_wise(
                    *map(pc.binary_repeat, (b"\0", b"\1"), lengths), b""
                )
                ids = pc.binary_join_element_wise(*parts, b"")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "loss_mask": mask}
            )

    columns = {"text": "text", **({"prompt": prompt} if prompt else {})}
    texts = docs.select(
        "doc_id",
        *[F.make_valid_utf8(column).alias(name) for name, column in columns.items()],
    )
    return texts.mapInArrow(
        encode_batches,
        f"doc_id {dict(texts.dtypes)['doc_id']}, ids binary, loss_mask binary",
    )
