import pyarrow as pa

from tests.llm.corpus import to_multiset, documents
from vaultloom.llm.blocks import map_blocks_with_counts
from vaultloom.llm.frames import select_keyed_texts
from vaultloom.llm.words import NON_SPACE, TokenizedTexts


def compute_word_counts(spark, rows):
    def hash_words(block):
        return TokenizedTexts(block["text"], NON_SPACE).hashes()

    def append_counts(block, corpus_counts):
        counts = pa.array(corpus_counts(hash_words(block)), pa.int64())
        return block.select(["doc_id", "copies"]).append_column("count", counts)

    texts_df = select_keyed_texts(documents(spark, rows))
    return map_blocks_with_counts(
        texts_df,
        hash_words,
        append_counts,
        "doc_id BIGINT, copies BIGINT, count BIGINT",
        1000,
    )


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each exchange in an executed plan."""
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if plan.nodeName() == "Exchange"
        else []
    )
    children = plan.children()
    return node_counts + [
        count
        for n in range(children.size())
        for count in get_shuffle_row_counts(children.apply(n))
    ]


def get_final_plan(rows):
    return rows._jdf.queryExecution().executedPlan().executedPlan()


def test_rows_are_deduplicated_per_block_and_texts_are_shuffled_once(spark):
    counts_df = compute_word_counts(
        spark, [(1, "common")] * 5000 + [(2, "common"), (3, "rare")]
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        [(1, 5000, 2), (2, 1, 2), (3, 1, 1)]
    )
    plan = get_final_plan(counts_df).toString()
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, small_hot_keys):
    counts_df = compute_word_counts(
        spark, [(1, "common"), (None, "common")] * 2500 + [(1, "other"), (2, "common")]
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        [(1, 2500, 3), (None, 2500, 3), (1, 1, 1), (2, 1, 3)]
    )
    assert max(get_shuffle_row_counts(get_final_plan(counts_df))) < 50
