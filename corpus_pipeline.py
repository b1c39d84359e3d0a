"""Build token shards from raw documents: quality filtering, deduplication, decontamination, domain mixing and packing.

Every stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Handling of nulls, duplicate rows and empty tables is documented on each stage's
underlying operator.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from safetylake.llm import jaccard_join, mixing, quality, queries
from safetylake.session import build_session, create_scratch_folder
from safetylake.sources.tables import read_table
from safetylake.storage import Folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. If no documents are labelled, all are kept."""
    return quality.filter_by_quality_score(
        docs, queries.train_quality_model(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    return jaccard_join.deduplicate_by_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return queries.load_benchmark(spark, sf_dir).remove_from(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each domain to its target weight, using the input token count as the budget."""
    return mixing.resample(
        docs, queries.build_language_classifier(docs), queries.LANGUAGE_MIXTURE
    )


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shards (to a new scratch folder by default) and return a per-document report of their contents."""
    return queries.write_and_verify_shards(
        docs,
        (
            Folder(spark, output)
            if output
            else create_scratch_folder(spark, "token_shards")
        ),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("domain_mixing", mix_domains),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet for the next stage to read."""
    scratch_folder = create_scratch_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"output": output} if stage is write_token_shards else {}
        docs = (scratch_folder / name).write_table(
            stage(spark, docs, sf_dir, **stage_kwargs)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards and their manifest")
    args = parser.parse_args()
    report_df = run(build_session(), args.data, args.output)
    report_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
