import json
import random
from hashlib import sha256

import numpy as np
import pytest
import tokenizers

from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    collect_sorted_tuples,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.bpe import (
    Tokenizer,
    UnsupportedTokenizer,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from trailweave.llm.kernels.tokens import OffsetDecoder, TextEncoder

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "İ",
    "é",
    "가",
    " ",
    "　",
    "\x1c",
    "\x85",
    "½",
    "123",
    "😀",
    " ",
    "  ",
    "\r\n",
    "the",
]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    latin = [chr(code) for code in range(0x300)]
    non_latin = [
        chr(code) for code in range(0x300, 0x20000, 61) if not 0xD800 <= code < 0xE000
    ]
    return [
        *(f"a{character}b {character}!" for character in latin + non_latin),
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS * 20 + latin, k=rng.randrange(12)))
            for _ in range(3_000)
        ),
        *("".join(rng.choices("aho", k=40)) for _ in range(500)),
        *(character * count for character in "a!.é😀" for count in range(1, 70)),
        "ha" * 20_001,
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_round_trips(
    reference: tokenizers.Tokenizer, texts: list[str]
) -> list[tuple[bytes, str]]:
    encodings = reference.encode_batch(texts, add_special_tokens=False)
    return [
        (pack_token_ids(enc.ids), reference.decode(enc.ids, skip_special_tokens=False))
        for enc in encodings
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_reference_tokenizer(tokenizer_dir, name):
    definition = Tokenizer.from_file(tokenizer_dir / name).definition
    texts = make_edge_case_texts()
    encoder = TextEncoder(json.loads(definition))
    decoder = OffsetDecoder(json.loads(definition))

    batched_ids = encoder.encode([text.encode() for text in texts]).to_pylist()
    unbatched_ids = [encoder.encode([text.encode()])[0].as_py() for text in texts[::97]]

    expected = reference_round_trips(tokenizers.Tokenizer.from_str(definition), texts)
    assert [(ids, decoder.decode(ids)) for ids in batched_ids] == expected
    assert unbatched_ids == batched_ids[::97]


def test_byte_level_tokenizer_round_trips_edge_cases(spark, tokenizer_dir):
    byte_tokenizer = Tokenizer.from_file(tokenizer_dir / "byte_bpe_50k.json")
    encoded_df = encode_documents(
        documents(spark, make_edge_case_documents()), byte_tokenizer
    )
    decoded_df = decode_documents(encoded_df, byte_tokenizer).drop("token_ids")
    assert collect_sorted_tuples(decoded_df) == normalize_rows(
        make_edge_case_documents()
    )


def test_workers_reuse_lookup_tables_across_tasks(spark, tokenizer, library):
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id doc_id", "md5(string(id)) text"
    )
    texts = [text for _, text in collect_sorted_tuples(df)]
    actual = collect_sorted_tuples(encode_and_decode(df, tokenizer))
    assert [row[1:] for row in actual] == reference_round_trips(library, texts)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, pack_token_ids([2**32 - 1, 0, 60_000, 1]))]
    df = spark.createDataFrame(rows, "doc_id int, token_ids binary").coalesce(1)
    assert collect_sorted_tuples(decode_documents(df, tokenizer).drop("token_ids")) == [
        (1, ""),
        (2, '! "'),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert decode_documents(
        encode_documents(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_unsupported_tokenizer_options(tokenizer):
    definition = json.loads(tokenizer.definition)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(UnsupportedTokenizer, match="dropout"):
        Tokenizer(json.dumps(definition))


def test_query_matches_reference_tokenizer(spark, sample, sample_rows, library):
    doc_ids, texts = zip(*sorted(sample_rows))
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, decoded) in zip(
            doc_ids, reference_round_trips(library, list(texts))
        )
    ]
    assert collect_sorted_tuples(queries.token_round_trip(spark, sample)) == expected
