"""Dead letters: the four-field envelope ``job&yyyyMMddHHmmss&error_type&payload``,
its parsing, and the replay edit that marks each re-sent payload with an attempt
counter (``consumer_mark``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_TOPIC_SUFFIX = "_error_data"
REPLAY_MARK = "consumer_mark"
ENVELOPE_FIELDS = ["job_name", "update_time", "error_type", "payload"]
SENT, PARKED = "sent", "parked"


def error_topic(source_topic: str) -> str:
    return source_topic + ERROR_TOPIC_SUFFIX


def envelope(job_name: str, update_time: str, error_type: Column | str, payload: Column) -> Column:
    """The envelope text; a null payload becomes '' so there are always four fields."""
    et = F.lit(error_type) if isinstance(error_type, str) else error_type
    return F.concat_ws("&", F.lit(job_name), F.lit(update_time), et, F.coalesce(payload, F.lit("")))


def parse_envelope(value: Column) -> list[Column]:
    """The four envelope fields; the payload keeps any later '&'."""
    parts = F.split(value, "&", 4)
    return [F.get(parts, i).alias(name) for i, name in enumerate(ENVELOPE_FIELDS)]


def envelope_job(value: Column) -> Column:
    """The job that wrote the envelope: the text before the first '&'."""
    return F.substring_index(value, "&", 1)


def source_topic_of(error_topic_col: Column) -> Column:
    return F.regexp_replace(error_topic_col, ERROR_TOPIC_SUFFIX + "$", "")


def mark_payload(payload: Column, max_attempts: int) -> tuple[Column, Column, Column]:
    """Replay edit of one payload: (status, new mark, value).

    A JSON object gets ``consumer_mark`` = "1" when absent, else its integer value
    (string or number) plus one, as a string; other keys are kept.  A payload that
    is not an object, whose mark is not an integer, or whose new mark would exceed
    ``max_attempts`` is parked unchanged.
    """
    obj = F.try_variant_get(F.try_parse_json(payload), "$", "map<string,variant>")
    mark = F.element_at(obj, F.lit(REPLAY_MARK))
    kind = F.schema_of_variant(mark)
    current = (F.when(mark.isNull(), F.lit(0))
                .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(mark, "$", "int"))
                .when(kind == "STRING", F.try_variant_get(mark, "$", "string").try_cast("int")))
    new_mark = current + 1
    sendable = obj.isNotNull() & current.isNotNull() & (new_mark <= max_attempts)
    edited = F.to_json(F.map_concat(
        F.map_filter(obj, lambda k, v: k != F.lit(REPLAY_MARK)),
        F.create_map(F.lit(REPLAY_MARK), F.parse_json(F.concat(F.lit('"'), new_mark.cast("string"), F.lit('"'))))))
    status = F.when(sendable, F.lit(SENT)).otherwise(F.lit(PARKED))
    value = F.when(sendable, edited).otherwise(payload)
    return status, F.when(sendable, new_mark), value


def latest_cursor(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """The current stored offset per ``keys``: latest ``saved_at``, ties to the larger offset."""
    return ledger.groupBy(*keys).agg(
        F.max_by(F.col("offset"), F.struct(F.col("saved_at"), F.col("offset"))).alias("offset"))
