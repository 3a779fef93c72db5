"""A content-addressed archive of WARC records with deduplicated payloads and verbatim headers.

The archive is a directory with two Parquet tables. ``payloads`` stores each distinct payload, keyed
by its SHA-256 digest. ``heads`` stores each record's raw headers, its payload digest, and whether
it is a revisit record, which references a payload instead of containing it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    raise_error,
    regexp_substr,
    sha2,
    struct,
    when,
)

from hearthline.functions.evaluation import expand_struct_once
from hearthline.llm.frames import look_up
from hearthline.llm.warc_records import header_field
from hearthline.operators.joins import salted_join
from hearthline.sources.filesystem import COMPLETION_MARKER, exists, mark
from hearthline.workspace import materialize_to_parquet

_HEAD_SCHEMA = "head binary, digest string, is_revisit boolean"
_PAYLOAD_SCHEMA = "digest string, payload binary"
_HEX_SHA256_PATTERN = "(?<=^sha256:)[0-9a-f]{64}$"
_ROW_GROUP_BYTES = 16 << 20


def write_archive(records: DataFrame, path: str) -> None:
    """Write records in the format produced by ``warc_records`` to a new archive directory.

    Digests are computed from the payload bytes, and the job fails if a record declares a different
    hex SHA-256 digest. Payloads are deduplicated within each task before the shuffle. Duplicate
    records are preserved, a null payload is treated as empty, and empty input produces an empty
    archive.

    Args:
        records: Input rows. Must be deterministic, because they are scanned three times.
        path: The output directory.
    """
    spark = records.sparkSession
    payload = coalesce("payload", lit(b""))
    declared_digest = regexp_substr(
        header_field("WARC-Payload-Digest"), lit(_HEX_SHA256_PATTERN)
    )
    is_revisit = (length(payload) == 0) & header_field("WARC-Type").eqNullSafe(
        "revisit"
    )
    hashed_df = records.select(
        "head",
        payload.alias("payload"),
        expand_struct_once(
            struct(sha2(payload, 256).alias("digest"), is_revisit.alias("is_revisit"))
        ),
    )
    verified_digest = (
        when(col("is_revisit"), declared_digest)
        .when(
            declared_digest.isNull() | (declared_digest == col("digest")), col("digest")
        )
        .otherwise(
            _raise_record_error(
                "The payload does not have the digest that its record declares"
            )
        )
    )
    _write_parquet(
        hashed_df.select("head", verified_digest.alias("digest"), "is_revisit"),
        f"{path}/heads",
    )

    non_revisit_df = (
        spark.read.schema(_HEAD_SCHEMA)
        .parquet(f"{path}/heads")
        .filter("NOT is_revisit")
    )
    with materialize_to_parquet(
        non_revisit_df.groupBy("digest").count().filter("count > 1"), "held-twice"
    ) as duplicate_digests:
        payloads_df = hashed_df.filter("NOT is_revisit").select("digest", "payload")
        if duplicate_digests.rows:
            deduplicated_df = look_up(
                payloads_df, duplicate_digests, "digest", "left_semi"
            ).distinct()
            payloads_df = look_up(
                payloads_df, duplicate_digests, "digest", "left_anti"
            ).unionByName(deduplicated_df)
        _write_parquet(payloads_df, f"{path}/payloads")
    mark(spark, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct the records byte for byte, in arbitrary order, by joining headers to payloads.

    Returns ``head``, ``payload``, ``full_payload`` and ``payload_digest``. For a revisit record,
    the last two describe the referenced payload, and ``full_payload`` is null if it is not in the
    archive. Payloads are verified against their digests: the job fails if one is corrupt, or is
    missing for a non-revisit record. The join is salted to spread skewed digests across tasks.

    Raises:
        FileNotFoundError: If ``path`` does not contain a complete archive.
    """
    if not exists(spark, f"{path}/{COMPLETION_MARKER}"):
        raise FileNotFoundError(f"{path} holds no complete archive")
    heads_df = spark.read.schema(_HEAD_SCHEMA).parquet(f"{path}/heads")
    payloads_df = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    checked_df = payloads_df.withColumn(
        "is_intact", sha2("payload", 256) == col("digest")
    )
    integrity_check = when(coalesce("is_intact", "is_revisit"), True).otherwise(
        _raise_record_error("The archive has lost or damaged a payload")
    )
    return (
        salted_join(heads_df, checked_df, ["digest"], "left")
        .filter(integrity_check)
        .selectExpr(
            "head",
            "IF(is_revisit, X'', payload) AS payload",
            "payload AS full_payload",
            "digest AS payload_digest",
        )
    )


def _raise_record_error(message: str) -> Column:
    return raise_error(concat_ws(": ", lit(message), header_field("WARC-Record-ID")))


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
