from tests.llm.corpora import documents, collect_sorted_tuples
from trailweave.llm.__main__ import main


def test_job_accepts_tokenizer_option(spark, tmp_path, tokenizer_dir, output):
    documents(spark, [(1, "Hello  world")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    options = [
        "--tokenizer",
        str(tokenizer_dir / "byte_bpe_50k.json"),
        "--save",
        output,
    ]
    main(["token_round_trip", str(tmp_path), *options])
    assert collect_sorted_tuples(
        spark.read.parquet(output).select("doc_id", "n_tokens")
    ) == [(1, 3)]
