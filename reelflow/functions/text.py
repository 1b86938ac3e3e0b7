"""Text normalisation: genre lists, tags and catalogue titles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Genre list separator and the placeholder the catalogue uses for "no genre".
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"

# A title ending in "(YYYY)" or "(YYYY-YYYY)"; group 1 is the name, group 2 the year.
RELEASE_YEAR_PATTERN = r"(?s)^(.*)\((\d{4})(?:-\d{4})?\)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(lst: str | Column, separator: str = GENRE_SEPARATOR) -> Column:
    """Split a delimited list into an array; items are kept as they are.

    ``'A||A|'`` gives four items, two of them empty; NULL gives NULL.
    """
    return F.split(_col(lst), _regex_literal(separator))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def clean_genre_items(genres: str | Column) -> Column:
    """Distinct trimmed lower-case genre items, without empty items or the placeholder."""
    items = F.transform(split_items(genres), lambda x: F.lower(F.trim(x)))
    kept = F.filter(items, lambda x: (x != F.lit("")) & (x != F.lit(NO_GENRES)))
    return F.array_distinct(kept)


def _make_normal_tag_udf():
    # Built in a closure so the function travels to the Python workers by value: the
    # executors need pandas, not this package.
    def normalise(tags: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s: str) -> str | None:
            folded = " ".join(ud.normalize("NFC", s).split()).lower()
            return folded or None

        # Few distinct tags make up most rows.
        codes, values = pd.factorize(tags)
        folded = np.array([*map(one, values), None], dtype=object)
        return pd.Series(folded[codes], index=tags.index, dtype=object)

    return pandas_udf(normalise, StringType())


_normal_tag_udf = _make_normal_tag_udf()


def normal_tag(tag: str | Column) -> Column:
    """Unicode NFC, trimmed, inner white-space runs made one space, lower-cased.

    NULL or empty results are NULL. Spark has no Unicode normalisation built in, so
    this is an Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return _normal_tag_udf(_col(tag))


def release_year(title: str | Column) -> Column:
    """First year of a trailing ``(YYYY)`` / ``(YYYY-YYYY)`` of the trimmed title, else NULL."""
    t = F.trim(_col(title))
    year = F.regexp_extract(t, RELEASE_YEAR_PATTERN, 2)
    return F.when(year != F.lit(""), year.cast("int"))


def title_name(title: str | Column) -> Column:
    """Trimmed title without its trailing release year, when it has one."""
    t = F.trim(_col(title))
    name = F.trim(F.regexp_extract(t, RELEASE_YEAR_PATTERN, 1))
    return F.when(F.regexp_extract(t, RELEASE_YEAR_PATTERN, 2) != F.lit(""), name).otherwise(t)
