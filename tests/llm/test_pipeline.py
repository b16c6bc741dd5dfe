"""End-to-end corpus pipeline tests. All documents, toxic text and benchmark items are synthetic."""

import numpy as np

import corpus_pipeline
from gatebook.llm.frames import store
from tests.llm.test_tokens_and_packing import encode
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_toxic_text
from tests.llm.texts import documents, generate_text, table


def test_each_stage_filters_expected_content_and_keeps_clean_documents(spark, tmp_path):
    original = generate_text(200, 901)
    passage = generate_text(90, 902)
    item = generate_text(20, 903)
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(42, n))
        for n in range(200)
    ]
    rows += [
        (300, original),
        (301, f"{original} and so on"),
        (302, original.replace("k", "K")),
    ]
    rows += [(400 + n, f"{generate_text(70, 910 + n)} {passage}") for n in range(2)]
    rows += [
        (500, f"{generate_text(60, 904)} {item}"),
        (600, None),
        (601, ""),
        (601, ""),
    ]
    docs = documents(spark, rows, "row", "removed_words").selectExpr(
        "*", "length(text) AS n_chars"
    )
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = table(spark, [(1, item)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids, retained, input_dtypes = {}, dict(rows), docs.dtypes
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        previous, retained = retained, {row.doc_id: row for row in docs.collect()}
        dropped_ids[name] = sorted(previous.keys() - retained.keys())
    assert dropped_ids == {
        "toxicity": list(range(0, 200, 4)),
        "near_dedup": [301, 302],
        "substring_dedup": [],
        "decontamination": [500],
    }
    assert [
        doc_id for doc_id, row in retained.items() if row.text != dict(rows)[doc_id]
    ] == [401]
    assert len(retained[401].text.split()) <= 77 and retained[401].n_chars == len(
        retained[401].text
    )

    segments = sorted(pack_stage(spark, docs, str(tmp_path)).collect())
    packed_ids = [
        int(n) for segment in segments for n in np.frombuffer(segment.ids, "<u4")
    ]
    texts = [retained[doc_id].text for doc_id in sorted(retained)]
    assert packed_ids == [n for ids in encode(texts) for n in (*ids, 2)]


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
