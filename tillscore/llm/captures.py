"""Group WARC records into captures, with one nested row per URL fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.operators.joins import join_dimensions
from tillscore.sources.scratch import materialize, materialize_compacted

_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(
    records_df: DataFrame, records_per_row: int = 10_000
) -> DataFrame:
    """Return one row per capture with capture_id, part, target_uri, date, response, requests and metadata.

    ``records_df`` is the materialised output of ``read_records``; it is scanned several times. Each response, revisit
    or resource record defines a capture and provides its id. Request and metadata records are linked to it through
    ``WARC-Concurrent-To``, in either direction and across files, directly or via one other such record. A record that
    matches several captures gets the smallest id. Records linked to no response form captures with a null response.

    Nested records are sorted by id. If a capture has more than ``records_per_row`` of them, they are split across
    rows of roughly that size, numbered by ``part``; the response is always in part 0. Records are deduplicated by id.
    Corrupt records, records with a null id and other record types are dropped. Empty input gives empty output.
    """
    record_type = F.col("record_type")

    def collect_sorted(target_type: str, *cols: str) -> Column:
        collected = F.collect_list(
            F.when(record_type == target_type, F.struct("record_id", *cols))
        )
        return F.array_sort(
            collected,
            lambda left, right: F.when(left.record_id < right.record_id, -1).otherwise(
                1
            ),
        )

    responses_df, auxiliary_df = _with_capture_ids(records_df)
    part_counts_df = auxiliary_df.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    part = (
        F.coalesce(F.pmod(F.xxhash64("record_id"), F.col("parts")), F.lit(0))
        .cast("int")
        .alias("part")
    )
    with_parts_df = join_dimensions(
        auxiliary_df,
        {"capture_id": materialize_compacted(part_counts_df.filter("parts > 1"))},
    )

    is_response = record_type.isin(*_RESPONSE_RECORD_TYPES)
    content_cols = [
        "http_line",
        "fields",
        "declared_digest",
        "payload_bytes",
        "payload_sha256",
        "payload",
    ]
    response = F.when(
        is_response, F.struct("record_id", "record_type", "refers_to", *content_cols)
    )
    primary_record = F.min(F.struct(~is_response, "target_uri", "date"))
    return (
        responses_df.unionByName(with_parts_df, allowMissingColumns=True)
        .groupBy("capture_id", part)
        .agg(
            primary_record.target_uri.alias("target_uri"),
            primary_record.date.alias("date"),
            F.min_by(
                response, F.when(is_response, F.struct("payload_sha256", record_type))
            ).alias("response"),
            collect_sorted("request", "http_line", "fields", "payload").alias(
                "requests"
            ),
            collect_sorted("metadata", "fields", "payload").alias("metadata"),
        )
    )


def page_index(captures_df: DataFrame) -> DataFrame:
    """Index captures written by ``write_archives``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A revisit takes its size and digest from the response it refers to, and ``refers_to`` is that page's id.
    All three are null if that response is not in ``captures_df``.
    """
    pages_df = materialize(
        captures_df.dropna(subset="response").select(
            F.get("metadata", 0).fields["page-id"].try_cast("long").alias("page_id"),
            "response.payload_bytes",
            F.col("response.payload_sha256").alias("payload_digest"),
            "response.record_type",
            "response.refers_to",
            "capture_id",
        )
    )
    content = F.struct("page_id", "payload_bytes", "payload_digest")
    responses_df = pages_df.select(
        F.col("capture_id").alias("refers_to"), content.alias("original")
    )
    originals_df = materialize(
        responses_df.join(pages_df.select("refers_to").distinct(), "refers_to", "semi")
    )
    resolved = F.when(F.col("record_type") == "revisit", F.col("original")).otherwise(
        content
    )
    return join_dimensions(pages_df, {"refers_to": originals_df}).select(
        "page_id",
        resolved.payload_bytes.alias("payload_bytes"),
        resolved.payload_digest.alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def _with_capture_ids(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the response records and the deduplicated auxiliary records, each with a ``capture_id``."""
    valid_df = records_df.drop("capture_id").filter(
        F.col("error").isNull() & F.col("record_id").isNotNull()
    )
    responses_df, auxiliary_df = (
        valid_df.filter(F.col("record_type").isin(*types))
        for types in (_RESPONSE_RECORD_TYPES, _AUXILIARY_RECORD_TYPES)
    )

    def explode_links(df: DataFrame) -> DataFrame:
        return df.select("record_id", F.explode("concurrent_to").alias("named"))

    def pick_min_capture_id(pairs_df: DataFrame) -> DataFrame:
        grouped = pairs_df.toDF("record_id", "capture_id").groupBy("record_id")
        return grouped.agg(F.min("capture_id").alias("capture_id"))

    # These joins read materialised tables and require no output partitioning, so Spark can split skewed keys.
    response_ids_df = responses_df.select(F.col("record_id").alias("named"))
    links_df = (
        explode_links(auxiliary_df)
        .join(response_ids_df, "named", "semi")
        .select("record_id", "named")
    )
    direct_df = materialize(
        pick_min_capture_id(
            links_df.union(explode_links(responses_df).select("named", "record_id"))
        )
    )
    bidirectional_df = explode_links(auxiliary_df).union(
        explode_links(auxiliary_df).select("named", "record_id")
    )
    neighbours_df = bidirectional_df.join(
        direct_df.withColumnRenamed("record_id", "named"), "named"
    ).drop("named")
    indirect_df = materialize_compacted(
        pick_min_capture_id(neighbours_df)
    ).withColumnRenamed("capture_id", "indirect_id")

    deduplicated_df = auxiliary_df.dropDuplicates(["record_id"])
    joined_df = deduplicated_df.join(direct_df, "record_id", "left").join(
        indirect_df, "record_id", "left"
    )
    capture_id = F.coalesce(
        "capture_id", "indirect_id", F.array_min("concurrent_to"), "record_id"
    )
    return responses_df.withColumn(
        "capture_id", F.col("record_id")
    ), joined_df.withColumn("capture_id", capture_id)
