"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the output of the previous one. Outputs are checkpointed to shared storage, so
losing an executor recomputes at most part of one stage. With an explicit work directory, a run can
also resume after an application failure::

    spark-submit corpus_pipeline.py /data/corpus /data/mixes/august
"""

import argparse
import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.llm import decontamination, language, line_dedup, minhash, mixing
from regsnap.llm.jobs import read_corpus_table
from regsnap.session import build_session
from regsnap.sources.files import HadoopFileSystem, literal_path
from regsnap.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null texts and texts without letters are dropped. If no row has a language label, all rows are
    dropped. Rows are classified by their text, even when their own ``lang`` is null or wrong.
    """
    return language.keep_languages(docs, language.train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    deduped_df = line_dedup.remove_repeated_lines(packed_df)
    is_unchanged = F.size("removed_lines") == 0
    updated = F.col("document").withField("text", F.col("text"))
    updated = updated.withField(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    remaining_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    document = F.when(is_unchanged, F.col("document")).otherwise(updated)
    return remaining_df.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the first of each cluster.

    Rows with no id or no words are kept. Rows with the same id are deduplicated to one.
    """
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table. Null texts are kept."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row once per ``epoch`` it is sampled in. Null is treated as its own source."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the training mix.

    Each stage attempt writes to a new directory under ``work_dir``, and a ``<stage>.json`` manifest
    records the successful one. A rerun resumes after the last completed stage and never overwrites
    existing output.

    Args:
        spark: The Spark session.
        sf_dir: Directory containing the ``documents`` and ``benchmark`` tables. They must not
            change before an interrupted run is resumed.
        work_dir: Directory for stage outputs. Defaults to a new directory on shared storage.

    Raises:
        ValueError: If ``work_dir`` contains a stage output built from a different input.
    """
    base_dir = work_dir or new_scratch_path(spark)
    fs = HadoopFileSystem(spark, base_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    source = str(sf_dir).rstrip("/")
    for name, stage in STAGES:
        manifest_path = f"{base_dir}/{name}.json"
        if not fs.exists(manifest_path):
            output = f"{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{output}")
            fs.create_text(
                manifest_path, json.dumps({"input": source, "output": output})
            )
        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["input"] != source:
            raise ValueError(
                f"{manifest_path} was made from {manifest['input']}, not from {source}"
            )
        source = manifest["output"]
        docs = spark.read.parquet(literal_path(f"{base_dir}/{source}"))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir", help="where to store the stages; give it again to resume"
    )
    options = parser.parse_args(argv)
    mix_df = run(build_session(), options.data_dir, options.work_dir)
    print(
        f"{mix_df.count()} rows; {options.work_dir}/{STAGES[-1][0]}.json names their folder"
    )


if __name__ == "__main__":
    main()
