"""Convert raw documents to training token IDs: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input schema. Submit this file with a corpus directory and a new output directory to run the pipeline.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from fleetgauge.llm.decontaminate import drop_contaminated
from fleetgauge.llm.language import fit_language_model, filter_by_language_score
from fleetgauge.llm.merge_dropout import PieceModel, with_piece_ids
from fleetgauge.llm.near_duplicates import drop_near_duplicates
from fleetgauge.llm.queries import corpus_table
from fleetgauge.llm.secret_scan import redact_secrets
from fleetgauge.llm.vocabularies import PIECE_MODEL_FILE, resolve_vocabulary_file
from fleetgauge.session import build_session
from fleetgauge.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language, using a model trained on the documents' own labels."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece IDs with merge dropout and verify the round trip by decoding."""
    encoded = with_piece_ids(
        docs, PieceModel(resolve_vocabulary_file(PIECE_MODEL_FILE))
    )
    return encoded.select("doc_id", "lang", "source", "n_tokens", "lossless", "ids")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared directory."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
