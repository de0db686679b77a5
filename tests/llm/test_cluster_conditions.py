"""Check that operators that shuffle return the same rows under simulated large-cluster conditions."""

from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest

from quayline.llm import plans
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, prose, collect_sorted_tuples
from tests.llm.test_embeddings import SCHEMA, make_vector_at_cosine
from tests.llm.test_privacy import make_name_address_texts

PLANS = [
    plans.near_duplicate_documents,
    plans.near_duplicate_embeddings,
    plans.quality_verdicts,
    plans.stored_tokens,
    plans.packed_pieces,
    plans.personal_data,
    plans.document_shards,
]


@pytest.fixture(scope="module")
def tables(frame, tmp_path_factory):
    """Write skewed synthetic tables in which one text and one vector each make up a third of the rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(0)
    texts = [
        *make_name_address_texts(),
        *map(prose, range(200, 300)),
        *(f"{prose(7, 600)} {n}" for n in range(36)),
    ]
    docs_df = frame(
        [*enumerate(texts + texts[:1] * 100), *EDGE_CASE_ROWS[:9]], DOCS_SCHEMA
    )
    vectors = list(rng.normal(size=(400, 16)))
    vectors += [
        make_vector_at_cosine(vectors[i % 20], 0.97, rng) for i in range(200)
    ] + vectors[:1] * 300
    for name, df in {
        "documents": docs_df.selectExpr("*", "'en' AS lang"),
        "labels": docs_df.selectExpr("doc_id", "1 AS quality"),
        "embeddings": frame(
            [(i, vector.tolist()) for i, vector in enumerate(vectors)], SCHEMA
        ),
    }.items():
        df.coalesce(1).write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def run_with_shuffle_loss(spark, job):
    """Run ``job`` and return its result and the number of retried stages.

    All shuffle output is unregistered whenever a new stage starts, simulating executor loss.
    """
    sc, seen_stage_ids = spark.sparkContext, set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    executor_id = sc.getConf().get("spark.executor.id")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not wait([future], timeout=0.002).done:
            if (
                new_stage_ids := set(status_tracker.getActiveStageIds())
                - seen_stage_ids
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                seen_stage_ids |= new_stage_ids
    stages = filter(None, map(status_tracker.getStageInfo, seen_stage_ids))
    return future.result(), sum(stage.currentAttemptId > 0 for stage in stages)


@pytest.mark.parametrize("plan", PLANS)
def test_results_are_unchanged_by_shuffle_joins_and_shuffle_loss(
    spark, tables, stop_broadcasts, plan
):
    expected = collect_sorted_tuples(plan(spark, tables))
    stop_broadcasts()
    actual, retried_stages = run_with_shuffle_loss(
        spark, lambda: collect_sorted_tuples(plan(spark, tables))
    )
    assert actual == expected
    if not retried_stages:
        pytest.skip("every task had read its input before the files were lost")
