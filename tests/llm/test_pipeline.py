import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import models
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def read_stage_rows(output_dir: str, stage: str) -> list[tuple[int, str]]:
    columns = pq.read_table(f"{output_dir}/{stage}").to_pydict()
    assert list(columns) == ["doc_id", "text", "lang", "source", "n_chars"]
    assert columns["n_chars"] == list(map(len, columns["text"]))
    return sorted(zip(columns["doc_id"], columns["text"]))


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample, sample_rows, library, output
):
    pieces = corpus_pipeline.run(spark, sample, output).collect()
    filtered, exact_deduped, near_deduped, span_deduped = (
        read_stage_rows(output, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert set(filtered) < set(sample_rows)
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in dict(filtered)) == label["quality"] for label in labels
    ) >= 0.98 * len(labels)
    assert exact_deduped == [
        row
        for row, group_info in zip(
            filtered, models.find_exact_duplicate_groups(filtered)
        )
        if group_info[3]
    ]
    components = models.hamming_components(
        {doc_id: models.simhash(text) for doc_id, text in exact_deduped}, 3
    )
    assert near_deduped == [
        (doc_id, text) for doc_id, text in exact_deduped if components[doc_id] == doc_id
    ]
    cleaned_rows = [
        (doc_id, remaining.decode(errors="ignore"))
        for doc_id, _, _, remaining in models.find_repeated_spans(near_deduped, 200)
    ]
    assert (
        span_deduped
        == [(doc_id, text) for doc_id, text in cleaned_rows if text]
        != near_deduped
    )

    total_tokens = sum(
        len(enc.ids) + 1
        for enc in library.encode_batch([text for _, text in span_deduped])
    )
    assert {piece.doc_id for piece in pieces} == dict(span_deduped).keys()
    assert sum(len(piece.token_ids) for piece in pieces) == 4 * total_tokens


def test_every_stage_handles_empty_input(spark, sample):
    empty_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, sample).isEmpty()


def test_every_stage_handles_edge_cases_and_extra_columns(spark, sample, output):
    duplicate_id_rows = [
        (11, generate_text(11, 90) + generate_text(0, 90)),
        (11, generate_text(0, 90) + generate_text(12, 20)),
    ]
    docs_df = input_df = documents(
        spark,
        [*make_edge_case_documents(), (10, generate_text(10, 200)), *duplicate_id_rows],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, sample).write.parquet(f"{output}/{name}")
        docs_df = spark.read.parquet(f"{output}/{name}")
    assert docs_df.where("doc_id IN (2, 10)").count() == 2
