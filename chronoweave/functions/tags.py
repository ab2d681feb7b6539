"""``<key=value>`` tags inside log messages.

A tag is ``<``, a key of one or more characters other than ``<``, ``>`` and
``=``, then ``=``, a value of zero or more characters other than ``<`` and
``>``, then ``>``.  Tags may touch; text outside tags is ignored.  Keys and
values are kept exactly.  When a key repeats, its last value wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tag pattern: key in group 1, value in group 2.
TAG_PATTERN = r"<([^<>=]+)=([^<>]*)>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_tags(col: Column | str) -> Column:
    """All tags of a message as ``map<string,string>``; NULL message gives NULL.

    The text is searched once.  Tags are sorted by key and place, so that the
    last one of each key stands before another key, and only that one stays.
    """
    text = _c(col)

    def entry(found: Column, place: Column) -> Column:
        key = F.substring_index(found, "=", 1)
        return F.struct(
            F.substring(key, F.lit(2), F.length(key)).alias("key"), place.alias("place"),
            F.substring(found, F.length(key) + 2, F.length(found) - F.length(key) - 2).alias("value"),
        )

    def last_per_key(entries: Column) -> Column:
        last = F.filter(entries, lambda e, i: ~F.coalesce(F.get(entries, i + 1)["key"] == e["key"], F.lit(False)))
        return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))

    entries = F.array_sort(F.transform(F.regexp_extract_all(text, F.lit(TAG_PATTERN), 0), entry))
    # As the only element of an array the entries are worked out once per message.
    return F.when(text.isNotNull(), F.get(F.transform(F.array(entries), last_per_key), F.lit(0)))


def tag(tags: Column | str, key: str) -> Column:
    """One tag's value, NULL when absent."""
    return _c(tags).getItem(key)


def tag_value(text: Column | str, key: str) -> Column:
    """One tag's value read straight from the text; the last one wins, NULL when absent.

    Equal to ``tag(extract_tags(text), key)`` but with one scan for one key,
    so jobs that need a few tags do not build the whole map.  A key never
    holds ``<``, ``>`` or ``=``, so ``<key=`` can only open a tag of that key.
    """
    if any(ch in key for ch in "<>=") or "\\E" in key:
        raise ValueError(f"not a tag key: {key!r}")
    pattern = "<\\Q" + key + "\\E=([^<>]*)>"
    return F.try_element_at(F.regexp_extract_all(_c(text), F.lit(pattern), 1), F.lit(-1))


def integer_value(value: Column | str) -> Column:
    """A tag value holding an optional sign and digits, as bigint; NULL otherwise."""
    v = _c(value)
    return F.when(F.regexp_like(v, F.lit(r"^[+-]?[0-9]+\z")), v.try_cast("bigint"))


def boolean_value(value: Column | str) -> Column:
    """A tag value that is exactly 'true' or 'false', as boolean; NULL otherwise."""
    v = _c(value)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def tag_integer(tags: Column | str, key: str) -> Column:
    """A tag of a tag map holding an optional sign and digits, as bigint; NULL otherwise."""
    return integer_value(tag(tags, key))


def tag_boolean(tags: Column | str, key: str) -> Column:
    """A tag of a tag map that is exactly 'true' or 'false', as boolean; NULL otherwise."""
    return boolean_value(tag(tags, key))
