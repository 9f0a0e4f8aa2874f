"""Byte-pair encoding via a lookup table of distinct words, and decoding via a vocabulary lookup."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    pack,
    pack_varints,
    slice_by_size,
    unpack,
    unpack_varints,
)
from vaultloom.llm.frames import (
    BATCH_BYTES,
    compute_count_thresholds,
    store,
    make_text_udf,
    select_texts,
)
from vaultloom.llm.words import NON_SPACE, TokenizedTexts
from vaultloom.storage import temporary_folder

BROADCAST_BYTES = 32 << 20

_TOKEN_ID_DTYPE = "<u4"
_ENCODED_SCHEMA = "doc_id BIGINT, ids BINARY"
# Bytes of overhead per frequent word, in addition to its text and token IDs.
_WORD_OVERHEAD = 8
_RARE_WORD_CODE = 0
_HASH_BATCH_SIZE = 1 << 16

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WordTokenizer:
    """A tokenizer from the ``tokenizers`` library that drops whitespace and never merges across it."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        """Load a tokenizer from a local JSON file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sample = " It's  one,\ttwo\r\nor 3 "
        text_encoding, *word_encodings = tokenizer.encode_batch(
            [sample, *sample.split()], add_special_tokens=False
        )
        if text_encoding.ids != [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]:
            raise ValueError(
                f"{path} encodes white space, so its words cannot be encoded one by one"
            )
        if tokenizer.decoder is not None:
            raise ValueError(
                f"{path} has a decoder, so its pieces cannot be decoded one by one"
            )
        return cls(tokenizer.to_str())

    def pieces(self) -> list[str | None]:
        """Return the tokens indexed by ID, including special tokens."""
        tokenizer = Tokenizer.from_str(self.definition)
        return list(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
        )


def encode(
    docs_df: DataFrame, tokenizer: WordTokenizer, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode each text without adding special tokens, and return ``doc_id`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the format that training loaders memory-map;
    :func:`unpack_token_ids` converts it to an array. Each input row produces one output row, even if
    it is a duplicate or its ``doc_id`` is null. A null or blank text has no token IDs.

    Each distinct word in the corpus is encoded once. The most frequent words, up to
    ``broadcast_bytes``, are broadcast and joined map-side to avoid shuffling hot keys. Occurrences
    of all other words go through a shuffle join and are reassembled by position.
    """
    prepared_df, to_token_ids = _join_rare_words(docs_df, tokenizer, broadcast_bytes)
    return prepared_df.mapInArrow(to_token_ids, _ENCODED_SCHEMA)


def round_trip(
    docs_df: DataFrame, tokenizer: WordTokenizer, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Like :func:`encode`, but add a ``decoded`` column with the :func:`decoder` output for the token IDs.

    Both steps share one Python worker, which takes half the memory of chaining them separately.
    """
    prepared_df, to_token_ids = _join_rare_words(docs_df, tokenizer, broadcast_bytes)
    decode = _make_piece_decoder(docs_df.sparkSession, tokenizer)

    def encode_and_decode(batches: Batches) -> Batches:
        return (
            batch.append_column("decoded", decode(batch["ids"]))
            for batch in to_token_ids(batches)
        )

    return prepared_df.mapInArrow(
        encode_and_decode, f"{_ENCODED_SCHEMA}, decoded STRING"
    )


def build_word_table(texts_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each distinct whitespace-delimited ``word`` in ``text``, with its ``count`` and packed ``ids``."""
    broadcast_definition = texts_df.sparkSession.sparkContext.broadcast(
        tokenizer.definition
    )

    def encode_words(batches: Batches) -> Batches:
        # Disable tokenizer parallelism because each task has only one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task_tokenizer = Tokenizer.from_str(broadcast_definition.value)
        for batch in batches:
            encodings = task_tokenizer.encode_batch_fast(
                batch["word"].to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            yield batch.append_column(
                "ids",
                pack(
                    ids.offsets.to_numpy(),
                    ids.values.to_numpy().astype(_TOKEN_ID_DTYPE),
                ),
            )

    word_counts_df = (
        texts_df.select(F.explode(F.split("text", r"\s+")).alias("word"))
        .groupBy("word")
        .count()
    )
    return word_counts_df.mapInArrow(
        encode_words, "word STRING, count BIGINT, ids BINARY"
    )


def decoder(
    spark: SparkSession, tokenizer: WordTokenizer
) -> Callable[[Column | str], Column]:
    """Return a column function that decodes packed IDs to space-separated tokens, as the tokenizer does.

    The ID-to-token lookup table is only as large as the vocabulary, so it is broadcast and joined
    map-side, preserving token order. Special tokens are kept, unknown IDs are skipped, and null
    decodes to an empty string.
    """
    decode = _make_piece_decoder(spark, tokenizer)
    return make_text_udf(lambda: decode, "STRING")


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert packed token IDs to an array of integers."""

    def unpack_batch(packed: pa.Array) -> pa.Array:
        values, offsets = unpack(packed, _TOKEN_ID_DTYPE)
        return to_list_array(offsets, values.astype(np.int64))

    return make_text_udf(lambda: unpack_batch, "ARRAY<BIGINT>")(ids)


def _join_rare_words(
    docs_df: DataFrame, tokenizer: WordTokenizer, broadcast_bytes: int
) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Return the texts joined to their rare words' token IDs, and a function that adds the frequent words' IDs."""
    spark = docs_df.sparkSession
    # Rows with the same key and variant have identical text, so they share their rare words.
    texts_df = select_texts(docs_df).selectExpr(
        "*", "coalesce(doc_id, 0) AS key", "xxhash64(text) AS variant"
    )
    with temporary_folder(spark) as temp_dir:
        words_df = store(build_word_table(texts_df, tokenizer), temp_dir)
        size_expr = f"octet_length(word) + length(ids) + {_WORD_OVERHEAD}"
        min_count = (
            compute_count_thresholds(words_df, [], size_expr, broadcast_bytes)
            .first()
            .floor
        )
        is_frequent = F.col("count") >= min_count if min_count else F.lit(False)
        word_lookup = _FrequentWords(spark, words_df.where(is_frequent).toArrow())
        _release_memory()
        if words_df.where(~is_frequent).isEmpty():
            return texts_df, lambda batches: word_lookup.ids(word_lookup.codes(batches))
        # Materialize the join to release its shuffle files before the aggregation writes its own.
        joined_df = texts_df.mapInArrow(word_lookup.others, word_lookup.OTHERS).join(
            words_df.where(~is_frequent), "word"
        )
        rare_ids_df = store(
            store(joined_df.drop("word", "count"), temp_dir)
            .repartition("key", "variant")
            .groupBy("key", "variant")
            .agg(F.expr("sort_array(collect_set(struct(position, ids))).ids AS rare"))
        )
    codes_df = texts_df.mapInArrow(word_lookup.codes, word_lookup.CODES)
    return codes_df.join(rare_ids_df, ["key", "variant"], "left"), word_lookup.ids


def _make_piece_decoder(
    spark: SparkSession, tokenizer: WordTokenizer
) -> Callable[[pa.Array], pa.Array]:
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(tokenizer.pieces(), pa.string())
    )

    def decode(packed: pa.Array) -> pa.Array:
        ids, offsets = unpack(packed, _TOKEN_ID_DTYPE)
        tokens = broadcast_vocab.value.take(
            pa.array(ids, mask=ids >= len(broadcast_vocab.value))
        )
        unknown_indices = (
            pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        )
        return pc.binary_join(
            to_list_array(
                offsets - np.searchsorted(unknown_indices, offsets), tokens.drop_null()
            ),
            " ",
        )

    return decode


class _FrequentWords:
    """Broadcast lookup table of frequent words. A word's code is its 1-based frequency rank."""

    OTHERS = "key BIGINT, variant BIGINT, position INT, word STRING"
    CODES = "doc_id BIGINT, key BIGINT, variant BIGINT, codes BINARY"

    def __init__(self, spark: SparkSession, table: pa.Table) -> None:
        ranked = table.sort_by([("count", "descending")])
        words = ranked["word"].combine_chunks().cast(pa.binary())
        # Sorted hashes take far less memory than a hash table. Find a seed with no collisions.
        for seed in count():
            self._seed = seed
            hashes, ranks = np.unique(self._hashes(words), return_index=True)
            if len(hashes) == len(words):
                break
        self._words = spark.sparkContext.broadcast(
            (words, hashes, ranks.astype(np.int32))
        )
        self._ids = spark.sparkContext.broadcast(ranked["ids"].combine_chunks())

    def others(self, batches: Batches) -> Batches:
        """Yield the occurrences of rare words with their positions."""
        for batch, words, codes in self._look_up(batches):
            rare_indices = np.flatnonzero(codes == _RARE_WORD_CODE)
            row_indices = np.searchsorted(words.offsets, rare_indices, "right") - 1
            rare_batch = batch.select(["key", "variant"]).take(row_indices)
            rare_batch = rare_batch.append_column(
                "position",
                pa.array(rare_indices - words.offsets[row_indices], pa.int32()),
            )
            yield rare_batch.append_column(
                "word", words.values.take(rare_indices).cast(pa.string())
            )

    def codes(self, batches: Batches) -> Batches:
        """Dictionary-encode each text as word codes, which halves its shuffle size."""
        for batch, words, codes in self._look_up(batches):
            yield batch.drop_columns("text").append_column(
                "codes", pack_varints(words.offsets, codes)
            )

    def ids(self, batches: Batches) -> Batches:
        """Replace word codes with token IDs, filling in rare words in order from the ``rare`` column."""
        for batch in _split_batches(batches, "codes", BATCH_BYTES // 4):
            codes, offsets = unpack_varints(batch["codes"])
            is_rare = codes == _RARE_WORD_CODE
            ids = self._ids.value.take(pa.array(codes - 1, mask=is_rare))
            if is_rare.any():
                ids = pc.replace_with_mask(
                    ids, pa.array(is_rare), batch["rare"].flatten()
                )
            data, starts = flatten_bytes(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pack(starts[offsets], data)}
            )

    def _look_up(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
        frequent_words, hashes, ranks = self._words.value
        for batch in _split_batches(batches, "text", BATCH_BYTES):
            words = TokenizedTexts(batch["text"], NON_SPACE)
            encoded = words.values.dictionary_encode()
            codes = np.full(len(encoded.dictionary), _RARE_WORD_CODE, np.int32)
            if len(frequent_words):
                candidate_ranks = ranks[
                    np.searchsorted(hashes, self._hashes(encoded.dictionary))
                    % len(frequent_words)
                ]
                codes = np.where(
                    pc.equal(frequent_words.take(candidate_ranks), encoded.dictionary),
                    candidate_ranks + 1,
                    codes,
                )
            yield batch, words, codes[encoded.indices.to_numpy()]

    def _hashes(self, words: pa.Array) -> np.ndarray:
        chunks = (
            words.slice(start, _HASH_BATCH_SIZE)
            for start in range(0, len(words), _HASH_BATCH_SIZE)
        )
        values = chain.from_iterable(
            chunk.to_numpy(zero_copy_only=False) for chunk in chunks
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, values, repeat(self._seed)),
            np.uint64,
            len(words),
        )


def _split_batches(batches: Batches, column: str, target_bytes: int) -> Batches:
    for batch in batches:
        _release_memory()
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(batch[column]).to_numpy(), target_bytes
            )
        )


def _release_memory() -> None:
    """Release freed memory that the allocators would otherwise retain in addition to the word table."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
