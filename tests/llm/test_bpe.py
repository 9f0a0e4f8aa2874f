from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, stored
from vaultloom.llm import bpe
from vaultloom.llm.queries import WORD_TOKENIZER, bpe_round_trip, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.WordTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


def reference_round_trip(rows):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array(ids, "<u4").tobytes(), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("broadcast_bytes", [bpe.BROADCAST_BYTES, 30_000, 0])
def test_per_word_encoding_matches_reference_for_any_broadcast_size(
    spark, tokenizer, broadcast_bytes
):
    encoded_df = bpe.encode(
        documents(spark, make_edge_case_rows()), tokenizer, broadcast_bytes
    )
    assert to_multiset(
        encoded_df.withColumn("text", bpe.decoder(spark, tokenizer)("ids"))
    ) == to_multiset(reference_round_trip(make_edge_case_rows()))


def test_encodes_frequent_words_with_three_byte_codes(spark, tokenizer):
    rows = [(1, " ".join(f"w{n}" for n in range(70_000)))]
    assert to_multiset(bpe.encode(documents(spark, rows), tokenizer)) == to_multiset(
        row[:2] for row in reference_round_trip(rows)
    )


def test_round_trip_matches_reference_on_stored_documents(spark, data_dir):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in reference_round_trip(
            stored(data_dir, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(bpe_round_trip(spark, data_dir)) == to_multiset(expected)


def test_decoder_skips_unknown_and_null_ids(spark, tokenizer):
    ids = [4_000_000_000, 320, 49_408, 49_407]
    ids_df = spark.createDataFrame(
        [(np.array(ids, "<u4").tobytes(),), (None,)], "ids BINARY"
    ).coalesce(1)
    decoded = ids_df.select(
        bpe.decoder(spark, tokenizer)("ids"), bpe.unpack_token_ids("ids")
    ).collect()
    assert decoded == [("a</w> <|endoftext|>", ids), ("", [])]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        bpe.WordTokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
