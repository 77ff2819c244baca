"""Test that a very long text gives exact results, with peak memory at most a small multiple of its size."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import crf, queries, segmentation, simhash, tokens, toxicity
from gaugeline.llm.arrays import SubstringHasher
from tests.llm.samples import generate_text

# "grumbleworm" is a made-up toxic term.
PARAGRAPH = f"{generate_text(1, 1501)} grumbleworm {generate_text(2, 1501)}\n"
TIMES = 400
TEXT = (PARAGRAPH * TIMES).encode()


def measure_peak_memory[Result](func: Callable[[], Result]) -> tuple[Result, float]:
    """Call ``func`` and return its result and its peak memory usage as a multiple of the size of ``TEXT``."""
    tracemalloc.start()
    result, (_, peak_bytes) = func(), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak_bytes / len(TEXT)


@pytest.mark.parametrize(
    "text", [PARAGRAPH, f"{'one':^99}Two ", "a" * 99, " " * 99], ids=len
)
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, text):
    expected = simhash.fingerprint(text.encode(), 3)
    monkeypatch.setattr(simhash, "_SECTION_BYTES", 4)
    assert simhash.fingerprint(text.encode(), 3) == expected


def test_fingerprinting_uses_bounded_memory():
    fingerprint, peak_ratio = measure_peak_memory(lambda: simhash.fingerprint(TEXT, 1))
    assert (
        fingerprint == simhash.fingerprint(PARAGRAPH.encode(), 1) and peak_ratio < 0.5
    )


def test_toxicity_tagging_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 2**17)
    toxic_features = tokens.tokenize(
        pa.array([b"grumbleworm"]), SubstringHasher()
    ).features[0, :1]
    model = toxicity.ToxicityModel(
        toxic_features, crf.CrfWeights(np.array([12.0]), -6.0, 0.5)
    )
    batch = pa.record_batch({"doc_key": [1], "text": [TEXT]})
    (scored,), peak_ratio = measure_peak_memory(
        lambda: list(toxicity._score_batches(model, [batch]))
    )
    starts = range(
        PARAGRAPH.index("grumbleworm"), TIMES * len(PARAGRAPH), len(PARAGRAPH)
    )
    assert scored["spans"].to_pylist() == [
        [{"start": start, "end": start + 11} for start in starts]
    ]
    assert peak_ratio < 3


def test_segmentation_sampling_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(segmentation, "_SECTION_BYTES", 2**17)
    vocabulary = queries.load_default_vocabulary()
    batch = pa.record_batch({"doc_id": [1], "text": [TEXT], "seed": [1]})
    samples, peak_ratio = measure_peak_memory(
        lambda: segmentation._sample_batch(vocabulary, 2, batch)
    )
    assert vocabulary.decode(samples["piece_ids"]).to_pylist() == [TEXT, TEXT]
    assert peak_ratio * len(TEXT) < 4 * samples["piece_ids"].nbytes
