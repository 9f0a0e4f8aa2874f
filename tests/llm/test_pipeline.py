from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import to_multiset, documents, generate_text
from vaultloom.llm.frames import store

PASSAGE = generate_text(60, 1)
QUESTION = generate_text(15, 2)
ROWS = [
    (1, generate_text(200, 3), "en"),
    (1, generate_text(200, 3), "en"),
    (2, generate_text(200, 3) + " and more", "en"),
    (3, f"{generate_text(100, 4)}:{PASSAGE}.", None),
    (4, f"{generate_text(100, 5)};{PASSAGE}!", "en"),
    (5, f"{generate_text(100, 6)} {QUESTION}", "en"),
    (6, None, "en"),
    (7, "", None),
    (8, "12 34", "en"),
    (9, generate_text(60_000, 7), "en"),
    (None, generate_text(100, 8), "en"),
]


def tables(spark, output_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    input_dir = tables(spark, tmp_path, ROWS)
    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], input_dir)))
    assert [
        sorted(row.doc_id or 0 for row in df.select("doc_id").collect())
        for df in stage_dfs[1:]
    ] == [
        [0, 1, 1, 2, 3, 4, 5, 9],
        [0, 1, 3, 4, 5, 9],
        [0, 1, 3, 4, 5, 9],
        [0, 1, 3, 4, 9],
        [0, 1, 3, 4, 9],
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    changed_df = stage_dfs[-2].exceptAll(stage_dfs[0])
    assert to_multiset(changed_df, "doc_id", "text", "n_chars") == to_multiset(
        [(4, f"{generate_text(100, 5)};!", len(generate_text(100, 5)) + 2)]
    )
    assert (
        stage_dfs[-1].where("n_tokens < 100 OR length(ids) != 4 * n_tokens").isEmpty()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, tables(spark, tmp_path, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        [],
    )
