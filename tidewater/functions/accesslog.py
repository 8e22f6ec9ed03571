"""Web-server access log lines: ``host,host|||-|||dd/MMM/yyyy:HH:mm:ss +zone|||METHOD path HTTP/1.1|||status|||bytes|||agent``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = r"\|\|\|"
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss"


def log_fields(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR)


def first_host(fields: Column) -> Column:
    return F.substring_index(F.get(fields, 0), ",", 1)


def request_time(fields: Column) -> Column:
    """Wall-clock request time, zone ignored; null (never epoch 0) when unparseable."""
    text = F.substring_index(F.get(fields, 2), " ", 1)
    return F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN))


def request_path(fields: Column) -> Column:
    return F.get(F.split(F.get(fields, 3), " "), 1)


def status(fields: Column) -> Column:
    return F.get(fields, 4)


def route(path: Column) -> Column:
    """Path without its query string."""
    return F.substring_index(path, "?", 1)
