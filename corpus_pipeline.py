"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the columns of ``docs``, including extra ones. Empty input produces empty output.

    python corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.llm.decontamination import decontaminate
from rostrum.llm.language_id import LanguageModel
from rostrum.llm.line_dedup import drop_repeated_lines
from rostrum.llm.near_dedup import drop_near_duplicates
from rostrum.llm.queries import read_table, packing_layout
from rostrum.session import build_session
from rostrum.sources.scratch import Workspace
from rostrum.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts with no dominant language.

    Null texts and texts without letters are dropped. Rows without a ``lang`` label are classified
    like any other row.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and documents that lose every line.

    ``n_chars`` is recomputed if present.
    """
    deduped = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single copy of the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            write = workspace.keep if stage_number == len(STAGES) else workspace.store
            docs, stage_input = write(stage(spark, docs, sf_dir)), docs
            if stage_number > 1:
                workspace.discard(stage_input)
    return docs


def main() -> None:
    """Run the pipeline, and store its result as the table ``layout``."""
    parser = argparse.ArgumentParser(description=main.__doc__.replace("``", ""))
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="folder to write to")
    args = parser.parse_args()
    write_table(run(build_session(), args.data_dir), args.out_dir, "layout")


if __name__ == "__main__":
    main()
