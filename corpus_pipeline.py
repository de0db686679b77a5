"""From raw documents to packed training sequences: filter, deduplicate, sanitise and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first three preserve their input columns, regardless of column names, and all four accept an empty
DataFrame.

    python corpus_pipeline.py <folder with documents and labels> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quayline import build_session
from quayline.frames import MaterializedFrame
from quayline.llm import plans
from quayline.llm.packing import pack_documents
from quayline.llm.privacy import redact_personal_data
from quayline.llm.quality import filter_by_quality
from quayline.llm.simhash import drop_near_duplicates
from quayline.sources.dataset import Dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_by_quality(docs, Dataset(spark, sf_dir)["labels"])


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id per group."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and terms that reveal it, and recompute ``n_chars`` if present.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    return redact_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per piece with its position and ids."""
    return plans.piece_report(
        pack_documents(docs, plans.create_document_encoder(), plans.SEQUENCE_TOKENS)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in scratch space."""
    docs = Dataset(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = MaterializedFrame(stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
