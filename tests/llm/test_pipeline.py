from collections import defaultdict

import numpy as np

from corpus_pipeline import STAGES, run
from quayline.frames import MaterializedFrame
from quayline.llm import plans
from quayline.llm.tokens import ID_TYPE
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.llm.test_privacy import reference_spans
from tests.llm.test_simhash import brute_force_components


def test_packed_ids_match_filtered_deduplicated_redacted_texts(
    spark, data_dir, documents, token_ids
):
    accepted_rows = (
        plans.quality_verdicts(spark, data_dir)
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    components = brute_force_components(
        [(doc_id, documents[doc_id]) for (doc_id,) in accepted_rows]
    )
    texts = {
        doc_id: documents[doc_id]
        for doc_id, _, component_id in components
        if doc_id == component_id
    }
    for doc_id, text in texts.items():
        for kind, start, end in sorted(
            reference_spans(text), key=lambda span: -span[1]
        ):
            texts[doc_id] = text = f"{text[:start]}[{kind.upper()}]{text[end:]}"

    packed_ids = defaultdict(list)
    for piece in run(spark, data_dir).orderBy("start").collect():
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert packed_ids == {doc_id: token_ids(text) for doc_id, text in texts.items()}
    assert (
        len(texts) < len(accepted_rows) < len(documents)
        and not texts.items() <= documents.items()
    )


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, corpus):
    expected_counts = {
        "quality_rules": 0,
        "simhash_near_dedup": 8,
        "pii": len(EDGE_CASE_ROWS),
    }
    for name, stage in STAGES:
        docs_df = corpus(EDGE_CASE_ROWS).selectExpr(
            "*", "CAST(NULL AS bigint) AS n_chars"
        )
        result = MaterializedFrame(stage(spark, docs_df, data_dir))
        if name in expected_counts:
            assert (result.rows.dtypes, result.row_count) == (
                docs_df.dtypes,
                expected_counts[name],
            )
        else:
            assert result.rows.filter("start = 0").count() == len(EDGE_CASE_ROWS)
        assert stage(spark, docs_df.limit(0), data_dir).isEmpty()
