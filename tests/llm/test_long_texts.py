"""Long texts are processed in chunks, and results must not depend on the chunk size."""

import pytest

from tests.llm.corpora import generate_text
from trailweave.llm.kernels import batches
from trailweave.llm.kernels.hamming import simhash
from trailweave.llm.kernels.text_statistics import TextStatisticsExtractor

TEXTS = [
    "",
    "one",
    "one    two",
    "so so so so!! ñé ñé\n\n",
    "x" * 50,
    generate_text(0, 300),
]


@pytest.mark.parametrize("slab_bytes", [1, 2, 7, 100])
def test_fingerprints_and_statistics_are_independent_of_chunk_size(
    monkeypatch, slab_bytes
):
    def compute_results():
        encoded = [text.encode() for text in TEXTS]
        fingerprints = [simhash(text, size) for text in encoded for size in (1, 3, 5)]
        return fingerprints, [
            TextStatisticsExtractor().measure(text).tolist() for text in encoded
        ]

    expected = compute_results()
    monkeypatch.setattr(batches, "CHUNK_BYTES", slab_bytes)
    assert compute_results() == expected
