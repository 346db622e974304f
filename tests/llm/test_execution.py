"""How the corpus operators' tasks get their code and their texts."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from shelfcast.llm import execution
from shelfcast.llm.bpe import BytePairCodec
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.minhash import MinHasher
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.run_length_index import RunLengthIndex


def test_the_models_load_where_the_library_is_not_installed():
    shipped = [
        BytePairCodec,
        LanguageIdentifier,
        MinHasher,
        QualityClassifier,
        RunLengthIndex,
    ]
    load = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load], input=cloudpickle.dumps(shipped), check=True
    )


def test_batches_are_cut_by_bytes_and_keep_every_text_whole(monkeypatch):
    monkeypatch.setattr(execution, "BATCH_BYTES", 10)
    texts = ["aaaa", "", "bbbb", "c" * 25, "dd", "eeeeee"]
    batches = [
        batch.to_pylist() for batch in execution.bounded_batches(pa.array(texts))
    ]
    assert batches == [texts[:3], texts[3:5], texts[5:]]
