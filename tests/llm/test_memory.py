"""Tests that text processing releases freed memory and leaves no extra Python workers on the executors."""

from __future__ import annotations

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm.examples import SampleLimits, sample_labelled_texts
from ridelens.llm.words import text_batch_slices
from ridelens.workspace import scratch_room


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@pytest.mark.parametrize("repeat", [np.repeat, pa.repeat], ids=["numpy", "arrow"])
def test_text_batch_releases_freed_memory_and_preserves_results(repeat):
    texts = pa.array(["one run"])
    rss_before = resident_bytes()
    for _ in text_batch_slices(texts):
        # Fragment the heap: allocate 256 MB of small arrays and retain 2.5 MB scattered among them.
        retained_arrays = [repeat(value, 8192) for value in range(4096)][::-100]
    assert resident_bytes() - rss_before < 64 << 20
    assert [np.unique(array).tolist() for array in retained_arrays] == [
        [value] for value in range(4095, 0, -100)
    ]


def test_stopping_batch_iteration_early_restores_arrow_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    assert next(text_batch_slices(pa.array(["one run"]))) == slice(0, 1)
    assert pa.default_memory_pool().backend_name == original_backend


def test_sampling_does_not_use_python_rdd(spark, capsys):
    texts_df = spark.range(20).select("id", F.col("id").cast("string").alias("text"))
    labels_df = spark.range(20).select("id", F.pmod("id", F.lit(2)).alias("label"))
    with scratch_room(spark) as scratch:
        sample_df = sample_labelled_texts(
            texts_df, labels_df, (0, 1), SampleLimits(), scratch
        )
        assert sample_df.count() == 20
        sample_df.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "ExistingRDD" not in plan
