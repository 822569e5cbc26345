"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.picks import union_all
from ridelens.workspace import ScratchSpace

_SAMPLE_FIELDS = pa.schema({"label": pa.int32(), "lot": pa.int64()})


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the row count and total text bytes of the training sample."""

    rows: int = 10_000
    text_bytes: int = 12 << 20


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    classes: Sequence[int],
    limits: SampleLimits,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a deterministic sample of untruncated texts as ``text``, ``label`` and ``lot`` (the text hash).

    ``documents`` has the columns ``id`` and ``text``, and ``labels`` has ``id`` and ``label``. Rows with a null
    id or label, or with null or empty text, are excluded. Texts are deduplicated within each class.
    """
    docs_with_id = documents.dropna(subset="id")
    matched_labels = (
        labels.dropna()
        .distinct()
        .join(docs_with_id.select("id").distinct(), "id", "semi")
    )
    class_samples = [
        matched_labels.filter(F.col("label") == class_id)
        .orderBy(F.xxhash64("id"))
        .limit(limits.rows)
        for class_id in classes
    ]
    texts = docs_with_id.filter(F.col("text") != "").join(
        F.broadcast(union_all(class_samples)), "id"
    )
    hashed_texts = texts.select(
        "text", F.col("label").cast("int"), F.xxhash64("text").alias("lot")
    )
    candidates = scratch.keep(hashed_texts.dropDuplicates(["label", "lot"]))

    # The join fans out when several texts share an id, so apply the row limit again.
    sizes = candidates.select("label", "lot", F.octet_length("text"))
    sampled_sizes = union_all(
        sizes.filter(F.col("label") == class_id).orderBy("lot").limit(limits.rows)
        for class_id in classes
    )
    bytes_by_label: Counter[int] = Counter()
    selected_keys = []
    for label, text_hash, size in sorted(sampled_sizes.collect()):
        if bytes_by_label[label] + size <= limits.text_bytes:
            bytes_by_label[label] += size
            selected_keys.append({"label": label, "lot": text_hash})
    # Use Arrow: a plain list would become a Python RDD, making every executor start and keep a second worker pool.
    selected_keys_df = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_keys, _SAMPLE_FIELDS)
    )
    return candidates.join(F.broadcast(selected_keys_df), ["label", "lot"], "semi")
