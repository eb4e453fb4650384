"""The corpus pipeline on a small made-up table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from test_corpus_operators import TEXTS, docs, labels


def test_stages_keep_columns_and_drop_what_they_should(spark, docs, labels, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    table, sizes = docs, [len(TEXTS)]
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        table = stage(spark, table, scratch_dir).cache()
        assert table.columns == docs.columns
        sizes.append(table.count())
    # Exact copies: 3, one row of 4, the empty 6, 9 and one row without an id; near copies: 2 and 4.
    assert sizes[1:3] == [11, 9]
    assert corpus_pipeline.run(spark, scratch_dir).count() > 0
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    labels.limit(0).write.parquet(f"{scratch_dir}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
