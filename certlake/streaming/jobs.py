"""The streaming jobs: newest certificate per home, daily lodgements and
unknown categorical values, each run to completion or resumed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from certlake.functions.keys import parse_uprn
from certlake.operators import quality
from certlake.streaming.sink import batch_writer, committed_batches, compact, read_batches, snapshot_through
from certlake.streaming.source import register_stream

NEWEST_SCHEMA = "UPRN bigint, LMK_KEY bigint, INSPECTION_DATE date, CURRENT_ENERGY_RATING string"
UNKNOWN_SCHEMA = "column_name string, value string, rows bigint"

# A backlog is worked through in micro-batches of at most this many files,
# so the first run over a large register does not become one huge batch.
MAX_FILES_PER_TRIGGER = 1000

# After a run, the written batches are compacted into a snapshot once at
# least this many have accumulated since the last one.
COMPACT_AFTER = 50

# Vocabulary tables are configuration: at most this many rows are broadcast
# to the stream; a larger one is joined without the hint.
BROADCAST_VOCABULARY_LIMIT = 100_000


def _newest_key(inspection: F.Column, lmk: F.Column, rating: F.Column) -> F.Column:
    """A struct whose maximum is the newest certificate.

    Dated certificates beat undated ones, later dates beat earlier ones, and
    between equal dates the lowest certificate id wins.  ``max`` of this
    struct is associative, so it aggregates partially before every shuffle
    and merges with the stored state.
    """
    return F.struct(
        inspection.isNotNull().alias("dated"),
        inspection.alias("INSPECTION_DATE"),
        (-lmk).alias("newer_id"),
        lmk.alias("LMK_KEY"),
        rating.alias("CURRENT_ENERGY_RATING"),
    )


def newest_certificate_updates(certificates: DataFrame) -> DataFrame:
    """Running newest certificate per home; a streaming aggregation."""
    keyed = certificates.select(
        parse_uprn(F.col("UPRN")).alias("UPRN"), "LMK_KEY", "INSPECTION_DATE", "CURRENT_ENERGY_RATING"
    ).where(F.col("UPRN").isNotNull())
    best = F.max(_newest_key(F.col("INSPECTION_DATE"), F.col("LMK_KEY"), F.col("CURRENT_ENERGY_RATING")))
    return keyed.groupBy("UPRN").agg(best.alias("newest"))


def newest_certificate_state(updates: DataFrame) -> DataFrame:
    """Final newest certificate per home from all written updates."""
    merged = updates.groupBy("UPRN").agg(F.max("newest").alias("newest"))
    return merged.select(
        "UPRN",
        F.col("newest.LMK_KEY").alias("LMK_KEY"),
        F.col("newest.INSPECTION_DATE").alias("INSPECTION_DATE"),
        F.col("newest.CURRENT_ENERGY_RATING").alias("CURRENT_ENERGY_RATING"),
    )


def _maybe_compact(spark: SparkSession, path: str, schema: str, merge, compact_after: int | None) -> None:
    if compact_after is None:
        return
    _, last = snapshot_through(spark, path)
    if len(committed_batches(spark, path, after=last)) >= compact_after:
        compact(spark, path, schema, merge)


def _newest_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("UPRN").agg(F.max("newest").alias("newest"))


def _pairs_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "LMK_KEY").agg(F.max("copies").alias("copies"))


def _unknown_merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("column_name", "value").agg(F.max("rows").alias("rows"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, mode: str, sink, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_newest_certificates(
    spark: SparkSession,
    source: str,
    work_dir: str,
    table: str | None = "domestic_certs",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    once: bool = True,
    compact_after: int | None = COMPACT_AFTER,
) -> DataFrame:
    """Keep the newest certificate per home as the register streams in.

    ``work_dir`` holds the checkpoint (offsets and aggregation state) and the
    written updates; running again with the same folder resumes.  With
    ``once`` the job processes what is available and returns the final
    table; otherwise it keeps running and returns the table as written so far.
    """
    stream = register_stream(spark, source, table, max_files_per_trigger)
    query = _start(
        newest_certificate_updates(stream), "update", batch_writer(f"{work_dir}/updates"),
        f"{work_dir}/checkpoint", once,
    )
    schema = "UPRN bigint, newest " + _NEWEST_STRUCT
    if once:
        _run(query)
        _maybe_compact(spark, f"{work_dir}/updates", schema, _newest_merge, compact_after)
    return newest_certificate_state(read_batches(spark, f"{work_dir}/updates", schema))


_NEWEST_STRUCT = (
    "struct<dated:boolean,INSPECTION_DATE:date,newer_id:bigint,LMK_KEY:bigint,CURRENT_ENERGY_RATING:string>"
)


def stream_daily_lodgements(
    spark: SparkSession,
    source: str,
    work_dir: str,
    table: str | None = "domestic_certs",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    once: bool = True,
    compact_after: int | None = COMPACT_AFTER,
) -> DataFrame:
    """Certificates lodged per day, each certificate counted once, however late.

    The stream keeps a running count per ``(day, certificate)``: a stateful
    aggregation with no watermark, since a copy may come at any time.  Its
    partial aggregation collapses repeated deliveries before the shuffle, so
    a certificate delivered very many times costs no more than others.  Each
    micro-batch writes the pairs it touched; the result counts distinct
    pairs per day over all batches.
    """
    stream = register_stream(spark, source, table, max_files_per_trigger)
    pairs = stream.groupBy(F.col("LODGEMENT_DATE").alias("day"), "LMK_KEY").agg(F.count(F.lit(1)).alias("copies"))
    query = _start(pairs, "update", batch_writer(f"{work_dir}/pairs"), f"{work_dir}/checkpoint", once)
    schema = "day date, LMK_KEY bigint, copies bigint"
    if once:
        _run(query)
        _maybe_compact(spark, f"{work_dir}/pairs", schema, _pairs_merge, compact_after)
    written = read_batches(spark, f"{work_dir}/pairs", schema)
    return written.select("day", "LMK_KEY").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("certificates"))


def unknown_value_updates(
    certificates: DataFrame, vocabulary: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Running row counts of values outside their vocabulary; streaming."""
    known = vocabulary.select("field", "value").distinct()
    if vocabulary.count() <= BROADCAST_VOCABULARY_LIMIT:
        known = F.broadcast(known)
    melted = quality.melt_columns(certificates, columns)
    unknown = melted.join(known, ["field", "value"], "left_anti")
    return unknown.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def stream_unknown_values(
    spark: SparkSession,
    source: str,
    vocabulary: DataFrame,
    work_dir: str,
    columns: Mapping[str, str] = quality.DOMESTIC_VOCABULARY_COLUMNS,
    table: str | None = "domestic_certs",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    once: bool = True,
    compact_after: int | None = COMPACT_AFTER,
) -> DataFrame:
    """Continuously report categorical values outside their vocabulary."""
    stream = register_stream(spark, source, table, max_files_per_trigger)
    query = _start(
        unknown_value_updates(stream, vocabulary, columns), "update", batch_writer(f"{work_dir}/updates"),
        f"{work_dir}/checkpoint", once,
    )
    if once:
        _run(query)
        _maybe_compact(spark, f"{work_dir}/updates", UNKNOWN_SCHEMA, _unknown_merge, compact_after)
    updates = read_batches(spark, f"{work_dir}/updates", UNKNOWN_SCHEMA)
    return _unknown_merge(updates)
