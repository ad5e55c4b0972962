"""End-to-end tests for the corpus pipeline. The toxic text is synthetic test data."""

import corpus_pipeline
from shelfcast.llm.queries import read_corpus_table
from shelfcast.sources.scratch import ScratchFolder
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, write_corpus
from tests.tables import collect_sorted


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 80), "en", f"site{n % 2}") for n in range(60)]
    toxic_rows = [
        (n, f"{generate_text(n, 70)} you stupid idiot, loser", "en", None)
        for n in range(60, 80)
    ]
    exact_duplicate = (100, generate_text(1, 80))
    partial_duplicate = (101, f"{generate_text(101, 30)}\n{generate_text(2, 80)}")
    near_duplicate = (102, generate_text(3, 79))
    contaminated_row = (103, f"{generate_text(103, 40)} {generate_text(999, 10)}")
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents(
            spark,
            [
                *clean_rows,
                *toxic_rows,
                exact_duplicate,
                partial_duplicate,
                near_duplicate,
                contaminated_row,
                *EDGE_CASE_ROWS,
            ],
        ),
        labels=create_small_dataframe(
            spark, [(n, int(n >= 60)) for n in range(76)], "doc_id long, toxic int"
        ),
        benchmark=create_small_dataframe(
            spark, [(1, generate_text(999, 30))], "item_id long, text string"
        ),
    )
    expected_removals = [
        {row[:2] for row in toxic_rows},
        {exact_duplicate, partial_duplicate},
        {near_duplicate},
        {contaminated_row},
    ]

    docs = read_corpus_table(spark, data_dir)
    with ScratchFolder(spark) as scratch:
        for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_removals):
            output_df = scratch.stage(stage(spark, docs, data_dir))
            before, after = (
                set(collect_sorted(df, "doc_id", "text")) for df in (docs, output_df)
            )
            assert before - after == expected and output_df.dtypes == docs.dtypes
            docs = output_df
        mixed_rows = collect_sorted(
            corpus_pipeline.mix_documents(spark, docs, data_dir), "doc_id", "text"
        )
    assert (101, generate_text(101, 30)) in after
    assert set(mixed_rows) < after and len(mixed_rows) > len(set(mixed_rows))


def test_empty_tables_return_empty_mix(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=make_documents(spark, []),
        labels=create_small_dataframe(spark, [], "doc_id long, toxic int"),
        benchmark=create_small_dataframe(spark, [], "item_id long, text string"),
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
