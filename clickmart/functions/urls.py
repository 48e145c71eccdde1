"""URL parts from page logs, with plain string functions.

``parse_url`` is not used: it returns no host without a scheme, drops ports
and fragments, and keeps the leading slash of paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_schemes(url: Column, schemes: tuple[str, ...]) -> Column:
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme), F.lit(""))
    return url


def url_host(url: Column | str) -> Column:
    """Host (with port): schemes removed, cut at the first '/' and then at the first '?'."""
    text = _strip_schemes(_col(url), ("android-app://", "http://", "https://"))
    return F.split_part(F.split_part(text, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    """Path without the leading slash, up to the first '?' after it.

    The trailing slash and any fragment are kept.  Without a '/', the path is
    empty when there is a '?', and the whole text otherwise.
    """
    text = _strip_schemes(_col(url), ("http://", "https://"))
    slash = F.instr(text, "/")
    after_slash = F.substring(text, slash + 1, F.length(text))
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(slash > 0, F.split_part(after_slash, F.lit("?"), F.lit(1)))
        .when(F.instr(text, "?") > 0, F.lit(""))
        .otherwise(text)
    )


def url_parameter(url: Column | str, name: str) -> Column:
    """Text after the first ``name=`` up to the next '&'; null when absent or empty.

    Plain substring matching (``ref=`` also hits ``xref=``), no decoding.
    """
    key = F.lit(f"{name}=")
    text = _col(url)
    pos = F.instr(text, f"{name}=")
    after = F.substring(text, pos + F.length(key), F.length(text))
    value = F.split_part(after, F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))


def add_url_host(df: DataFrame, column: str, out: str) -> DataFrame:
    return df.withColumn(out, url_host(column))


def add_url_path(df: DataFrame, column: str, out: str) -> DataFrame:
    return df.withColumn(out, url_path(column))


def add_url_parameter(df: DataFrame, column: str, name: str, out: str) -> DataFrame:
    return df.withColumn(out, url_parameter(column, name))
