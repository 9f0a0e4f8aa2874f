from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, stored
from vaultloom.llm.queries import PIECE_MODEL, token_counts, tokenizer_path
from vaultloom.llm.token_counts import (
    build_automaton,
    count_pieces,
    count_tokens,
    load_word_piece_vocabulary,
)


def count_greedy_tokens(word, vocabulary, prefix=""):
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            n_suffix_tokens = count_greedy_tokens(word[end:], vocabulary, "##")
            return 1 + n_suffix_tokens if n_suffix_tokens or end == len(word) else 0
    return 0


def reference_token_counts(rows, vocabulary):
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    for doc_id, text in rows:
        encoded = tokenizer.encode(text or "")
        yield doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)


@settings(deadline=None, max_examples=400)
@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,4}", fullmatch=True), min_size=4),
    st.text("abc", min_size=1),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, word):
    for pieces in (vocabulary, vocabulary | {"a", "b", "##a", "##b"}):
        assert count_pieces(word, *build_automaton(pieces)) == count_greedy_tokens(
            word, pieces
        )


def test_failure_transition_emits_multiple_tokens():
    automaton = build_automaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        count_pieces(word, *automaton) for word in ("abcdz", "abcdx", "abcd", "b")
    ] == [4, 1, 0, 0]


def test_count_tokens_handles_edge_cases_and_empty_input(spark):
    vocabulary = load_word_piece_vocabulary(tokenizer_path(PIECE_MODEL))
    assert to_multiset(
        count_tokens(documents(spark, make_edge_case_rows()), vocabulary)
    ) == to_multiset(reference_token_counts(make_edge_case_rows(), vocabulary))
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    rows = stored(data_dir, "documents", "doc_id", "text")
    expected = reference_token_counts(
        rows, load_word_piece_vocabulary(tokenizer_path(PIECE_MODEL))
    )
    assert to_multiset(token_counts(spark, data_dir)) == to_multiset(expected)
