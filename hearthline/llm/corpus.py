"""Loaders for the text tables in a data directory and their tokenizer."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hearthline.llm.piece_model import PieceModel, load_piece_model
from hearthline.sources.tables import read_table, repartition_documents

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_documents(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout (by id hash) excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def load_tokenizer(model_file: str | None = None) -> PieceModel:
    """Load a SentencePiece model, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return load_piece_model(
        model_file or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
