"""Document fingerprints from spot signatures.

Articles and forms of "to be" are the anchors of a text. The words after an
anchor, without common ones, form a chain, and the set of a text's chains is
its fingerprint. Edits change only the chains they touch, and markup or lists
without running text add few. Two fingerprints are compared by the Jaccard
similarity of their sets; sets too different in length are not intersected.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that start a chain: English, French, German, Spanish.
ANCHORS = (
    "a an the is was are "
    "le la les un une est "
    "der die das ein eine ist "
    "el los las una es"
).split()
#: Common words that chains leave out; anchors within a chain stay marked.
COMMON = (
    "of and to in that it for on with as be by this at from "
    "de et des en du que pour par qui dans avec sur pas au "
    "und den von zu mit sich des auf für im nicht dem als "
    "y se del por con no su para al lo"
).split()
#: Words of a chain; the last chains of a text may be shorter.
CHAIN = 3
#: Pairs that cannot reach this similarity, as one set is so much longer, are given 0.
LEAST = 0.05


def _any_of(words: list[str]) -> str:
    """A pattern of the words, grouped by first letter so that most others fail at once."""
    groups = groupby(sorted(set(words)), key=lambda word: word[0])
    return f"(?:{'|'.join(f'{first}(?:{'|'.join(word[1:] for word in group)})' for first, group in groups)})"


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the distinct chains of the column ``text`` as sorted 32-bit hashes in column ``name``.

    Letter case and everything but letters and digits are ignored. The start
    of a text counts as an anchor. A text without a chain, such as an empty
    one, has one signature: that of all it holds. A null text has a null
    fingerprint. All rows and their other columns stay.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    plain = F.regexp_replace(f"{name}_words", f" {_any_of(COMMON)}(?= )", "")
    marked = F.concat(F.lit("|"), F.regexp_replace(plain, f" {_any_of(ANCHORS)}(?= )", " |"))
    chains = F.regexp_extract_all(marked, F.lit(rf"\| (?=([^ |]+(?:[ |]+[^ |]+){{0,{CHAIN - 1}}}))"), F.lit(1))
    found = F.sort_array(F.array_distinct(F.transform(chains, lambda chain: F.hash(chain))))
    # Each step is a column of its own, as an expression used twice would be computed twice.
    return (rows.withColumn(f"{name}_words", words).withColumn(name, found)
            .withColumn(name, F.when(F.size(name) > 0, F.col(name)).when(F.col(f"{name}_words").isNotNull(), F.array(F.hash(f"{name}_words")))).drop(f"{name}_words"))


def likeness(one: Column, other: Column, least: float = LEAST) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1.

    The shorter set's share of the longer one bounds it from above: where that
    stays under ``least`` the sets are not intersected and the result is 0.
    """
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    return F.when(shorter < least * longer, 0.0).otherwise(common / (shorter + longer - common))


def as_text(found: Column) -> Column:
    """A fingerprint as text: its signatures in ascending order."""
    return F.array_join(found.cast("array<string>"), " ")
