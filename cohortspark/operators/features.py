"""Classifying facts by text or through a dictionary, and attaching the results to units."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortspark.functions.text import contains_any
from cohortspark.functions.values import all_of, any_of, quoted

# Up to this many dictionary entries are written into the plan as a filter.
MAX_LISTED_CODES = 1000


def tag_facts(
    facts: DataFrame, tags: Mapping[str, Column], keep: Sequence[Column] = ()
) -> DataFrame:
    """The facts that meet a tag's condition or one to ``keep``, with a boolean column per tag."""
    return facts.withColumns(dict(tags)).filter(any_of([*tags, *keep]))


def tag_by_terms(
    facts: DataFrame, text: str, terms: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Like ``tag``, for facts whose ``text`` contains one of a tag's terms, in any case."""
    # As a plain column, the lower-casing would be inlined into every test and repeated per term.
    lowered = facts.selectExpr(
        "*", f"explode(array(lower({quoted(text)}))) AS _lowered"
    )
    tags = {name: contains_any("_lowered", terms[name], lowered=True) for name in terms}
    return tag_facts(lowered, tags).drop("_lowered")


def tag_by_dictionary(
    facts: DataFrame,
    dictionary: DataFrame,
    keys: Sequence[str],
    tags: Mapping[str, Column],
    max_listed_codes: int = MAX_LISTED_CODES,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Like ``tag``, with conditions on the dictionary entry that each fact refers to.

    The dictionary must be unique on ``keys``: the code, then qualifiers such as its version. When
    few entries qualify they become an ``IN`` filter that reaches the scan of the facts. Beyond
    that the two are joined.
    """
    entries = tag_facts(dictionary, tags).select(*keys, *tags)
    listed = entries.take(max_listed_codes + 1)
    if len(listed) > max_listed_codes:
        return facts.join(entries, list(keys), "left").filter(any_of([*tags, *keep]))
    conditions = {
        name: _matches_dictionary_entries(keys, [e for e in listed if e[name]])
        for name in tags
    }
    return tag_facts(facts, conditions, keep)


def _matches_dictionary_entries(keys: Sequence[str], entries: list[Row]) -> Column:
    code, *qualifiers = keys
    code_lists = defaultdict(list)
    for entry in entries:
        code_lists[tuple(entry[name] for name in qualifiers)].append(entry[code])
    return any_of(
        all_of(
            [
                F.col(code).isin(codes),
                *(F.col(q) == v for q, v in zip(qualifiers, values)),
            ]
        )
        for values, codes in code_lists.items()
    )


def attach(units: DataFrame, on: Sequence[str], *blocks: DataFrame) -> DataFrame:
    """Left-join blocks of features, each unique on ``on``, so that no unit is lost or repeated.

    A unit without a row in a block gets nulls, which mean "unknown".
    """
    for block in blocks:
        units = units.join(block, list(on), "left")
    return units


def fill_nulls_with_zero(units: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null by 0 in the columns where no record means that nothing happened."""
    return units.withColumns(
        {name: F.expr(f"coalesce({quoted(name)}, 0)") for name in columns}
    )
