"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from auditloom.llm import arrays
from auditloom.llm.frames import id_type

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
# Per-worker token cache limits: number of words, and characters per word.
_CACHED_WORDS, _CACHED_WORD_LENGTH = 500_000, 40
_TEXTS_PER_CALL, _WORDS_PER_LINE = 200, 200

# Normalizer and pre-tokenizer config for tokenizers that drop whitespace and never match across it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_END = "</w>"
# Lowercase Latin-1 letters and common trailing punctuation.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = '.,:;!?")#$%&*'


def tokenize_documents(
    docs: DataFrame, max_tokens: int, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, the chunk index ``piece``, its ``start`` and ``length`` in tokens, and its
    ``ids`` packed as ``ID_TYPE`` bytes. The tokenizer file is read once and broadcast to the
    executors. The ``TOKENIZER_DIR`` environment variable sets the default tokenizer's directory.

    Null or empty text produces one chunk containing only ``end_id``. Rows with null or duplicate
    ids are still tokenized. Other columns are ignored, and empty input produces no chunks.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for batch in arrays.rebatch_by_bytes(
            batches, block_bytes=arrays.VOCABULARY_BLOCK_BYTES
        ):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // max_tokens)
            doc_idx = np.repeat(np.arange(len(sizes)), counts)
            chunk_idx = arrays.concat_ranges(0, counts)
            length = np.minimum(sizes[doc_idx] - chunk_idx * max_tokens, max_tokens)
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": length,
                    "ids": arrays.to_binary(
                        terminated_ids, arrays.sizes_to_offsets(length)
                    ),
                }
            )

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    columns = "piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        tokenize_batches, f"doc_id {id_type(docs).simpleString()}, {columns}"
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            return self._tokenize(texts.to_pylist())
        words = arrays.split_words(texts)
        stems, suffixes = map(
            self._encode_words, _split_trailing_punctuation(words.vocabulary)
        )
        vocabulary = pc.binary_join_element_wise(
            stems, suffixes, pa.scalar(b"", stems.type)
        )
        ids, word_offsets = arrays.from_binary(vocabulary.take(words.indices), ID_TYPE)
        return ids, word_offsets[words.offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct))
        missing = [word for word, ids in zip(distinct, encoded) if ids is None]
        if len(self._known) + len(missing) > _CACHED_WORDS:
            self._known = {
                word: ids for word, ids in zip(distinct, encoded) if ids is not None
            }

        new_ids = self._learn(list(filter(str.isalpha, missing)), at_once=True)
        new_ids |= self._learn(list(filterfalse(str.isalpha, missing)), at_once=False)
        self._known.update(
            item for item in new_ids.items() if len(item[0]) <= _CACHED_WORD_LENGTH
        )
        encoded = [
            new_ids[word] if ids is None else ids
            for word, ids in zip(distinct, encoded)
        ]
        return pa.array(encoded, pa.large_binary()).take(words.indices)

    def _learn(self, words: list[str], at_once: bool) -> dict[str, bytes]:
        """Map each word to its packed token ids.

        ``at_once`` joins the words into lines first, which is faster but requires exactly one
        end-of-word token per word. If the counts differ, words are tokenized individually.
        """
        if at_once:
            starts = range(0, len(words), _WORDS_PER_LINE)
            ids, _ = self._tokenize(
                [" ".join(words[i : i + _WORDS_PER_LINE]) for i in starts]
            )
            offsets = np.flatnonzero(np.concatenate([[True], self._ends_word[ids]]))
        if not at_once or len(offsets) != len(words) + 1:
            ids, offsets = self._tokenize(words)
        return dict(
            zip(words, arrays.to_binary(ids, offsets).to_numpy(zero_copy_only=False))
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += (encoding.ids for encoding in encodings)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), arrays.sizes_to_offsets(
            sizes
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([token.endswith(_WORD_END) for token in tokens])


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase alphabetic Latin-1 words and split off trailing punctuation as the tokenizer would.

    Other words are left unchanged.
    """
    is_plain = pc.match_substring_regex(
        words, f"^[{_LETTERS}{_LETTERS.upper()}]+[{_PUNCTUATION}]*$"
    )
    lowercased = pc.utf8_lower(words)
    stems = pc.if_else(is_plain, pc.utf8_rtrim(lowercased, _PUNCTUATION), words)
    return stems, pc.if_else(is_plain, pc.utf8_ltrim(lowercased, _LETTERS), "")


def _encodes_words_independently(definition: dict) -> bool:
    """Check whether encoding word by word is guaranteed to match encoding the full text."""
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizers[:1] == [_WORD_SPLIT]
        and [step["type"] for step in pre_tokenizers[1:]] == ["ByteLevel"]
        and definition["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )
