"""Stable numeric ids derived from text with MD5.

The id is the integer whose hexadecimal digits are the first 15 characters of
the lower-case hex MD5 digest of the text's UTF-8 bytes, so it lies in
[0, 2^60) and is the same in every run, process and engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_id(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def url_path(url: Column | str) -> Column:
    """The text of a URL before the first '?'."""
    url = F.col(url) if isinstance(url, str) else url
    return F.substring_index(url, "?", 1)
