"""Text helpers: name checks as column expressions and Jaro-Winkler similarity.

Jaro-Winkler has no Spark built-in, so it runs as an Arrow-batched pandas UDF over pairs
that the job has already formed; the per-pair loop is the only Python on the row path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from walletlake.functions.core import col

# Vowels for the gibberish-name check; accented letters count only as themselves.
VOWELS = "aeiouyAEIOUY"


def has_no_vowel(c: str | Column) -> Column:
    return ~col(c).rlike(f"[{VOWELS}]")


def has_non_name_char(c: str | Column) -> Column:
    """True when the text holds anything but letters (any script), spaces, hyphens or
    apostrophes."""
    return col(c).rlike(r"[^\p{L} '\-]")


def jaro_winkler(a: str | None, b: str | None, prefix_scale: float = 0.1,
                 max_prefix: int = 4, boost_threshold: float = 0.7) -> float | None:
    """Jaro-Winkler similarity in [0, 1]; the common-prefix bonus applies above
    ``boost_threshold``."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    a_match = [False] * la
    b_match = [False] * lb
    matches = 0
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not b_match[j] and b[j] == ch:
                a_match[i] = b_match[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    half_transpositions = 0
    j = 0
    for i in range(la):
        if a_match[i]:
            while not b_match[j]:
                j += 1
            if a[i] != b[j]:
                half_transpositions += 1
            j += 1
    t = half_transpositions // 2
    jaro = (matches / la + matches / lb + (matches - t) / matches) / 3
    if jaro <= boost_threshold:
        return jaro
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_scale * (1 - jaro)


@pandas_udf(DoubleType())
def jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised wrapper: one Arrow batch of pairs per call."""
    return pd.Series([jaro_winkler(x, y) for x, y in zip(a, b)], dtype="float64")


def round_half_up(c: Column) -> Column:
    return F.floor(c + F.lit(0.5))
