"""Join wildcard patterns to the texts they match, where both sides may be large.

A text can match only if it contains the pattern's literal fragments: its prefix, its suffix and every
fragment between two wildcards. Each pattern therefore has several probes (blocking keys): one for its prefix and
suffix, and one per inner fragment. The texts matching each probe are counted, each pattern is joined on its most
selective probe, and only those candidates are checked against the full pattern. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.scratch import materialize

# A probe uses at most this many characters of a fragment. This caps the number of probe shapes
# collected to the driver at 25 * 25 + 24, regardless of the data.
MAX_FRAGMENT_LENGTH = 24


def join_patterns(patterns: DataFrame, texts: DataFrame, text_col: str) -> DataFrame:
    """Join each row of ``texts`` to every distinct ``pattern`` that fully matches its ``text_col``.

    ``%`` matches any sequence of characters and ``_`` matches exactly one. There is no escape character.
    """
    has_wildcard = F.col("pattern").rlike("[%_]")
    patterns = patterns.select("pattern")
    exact_matches = join_skewed(
        texts.withColumn("pattern", F.col(text_col)),
        patterns.where(~has_wildcard).distinct(),
        ["pattern"],
        "inner",
    )
    candidates = find_candidate_pairs(
        patterns.where(has_wildcard).distinct(), texts, text_col
    )
    return exact_matches.unionByName(
        candidates.where(F.regexp_like(text_col, _wildcard_to_regex("pattern")))
    )


def find_candidate_pairs(
    patterns: DataFrame, texts: DataFrame, text_col: str
) -> DataFrame:
    """Join ``texts`` to the distinct wildcard ``patterns`` on each pattern's most selective probe."""
    probes = materialize(_build_pattern_probes(patterns))
    shapes = sorted(probes.select("_head", "_tail", "_inner").distinct().collect())
    if not shapes:
        return texts.withColumn("pattern", F.col(text_col)).where("false")
    probe_matches = materialize(
        occurring_in(_build_text_probes(texts, text_col, shapes), probes, "_probe")
    )
    probe_counts = join_skewed(
        probes,
        aggregate_by_key(probe_matches, ["_probe"], "count(*) AS _texts"),
        ["_probe"],
    )
    rarest_probes = aggregate_by_key(
        probe_counts,
        ["pattern"],
        "min_by(_probe, struct(coalesce(_texts, 0), _probe)) AS _probe",
    )
    return probe_matches.join(rarest_probes, "_probe").drop("_probe")


def _probe(text_col: str, fragment: str) -> str:
    return f"xxhash64(_head, _tail, left({text_col}, _head), right({text_col}, _tail), left({fragment}, _inner)) AS _probe"


def _build_pattern_probes(patterns: DataFrame) -> DataFrame:
    """Return one row per pattern and probe, with its shape: the prefix and suffix lengths, or inner fragment length."""

    def capped_length(fragment: str) -> str:
        return f"least(length({fragment}), {MAX_FRAGMENT_LENGTH})"

    return (
        patterns.selectExpr("pattern", "split(pattern, '[%_]+') AS _pieces")
        .selectExpr(
            "*",
            "explode(array_append(slice(_pieces, 2, size(_pieces) - 2), '')) AS _piece",
        )
        .selectExpr(
            "pattern",
            "_piece",
            f"IF(_piece = '', {capped_length('element_at(_pieces, 1)')}, 0) AS _head",
            f"IF(_piece = '', {capped_length('element_at(_pieces, -1)')}, 0) AS _tail",
            f"{capped_length('_piece')} AS _inner",
        )
        .selectExpr("* EXCEPT (_piece)", _probe("pattern", "_piece"))
    )


def _build_text_probes(
    texts: DataFrame, text_col: str, shapes: list[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per text and distinct probe, generating only the probe ``shapes`` that the patterns use."""
    shapes_sql = ", ".join(
        f"struct({prefix_len}, {suffix_len}, {inner_len})"
        for prefix_len, suffix_len, inner_len in shapes
    )
    return (
        texts.selectExpr("*", f"inline(array({shapes_sql})) AS (_head, _tail, _inner)")
        .where(f"_head + _tail + _inner <= length({text_col})")
        .selectExpr(
            "*",
            f"explode(sequence(1, IF(_inner = 0, 1, length({text_col}) - _inner + 1))) AS _start",
        )
        .where(
            f"_start = 1 OR _start = instr({text_col}, substr({text_col}, _start, _inner))"
        )
        .selectExpr(*texts.columns, _probe(text_col, f"substr({text_col}, _start)"))
    )


def _wildcard_to_regex(pattern_col: str) -> Column:
    escaped = F.regexp_replace(pattern_col, r"[\p{Punct}&&[^%_]]", r"\\$0")
    body = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(".*"))
    return F.concat(F.lit(r"(?s)\A"), body, F.lit(r"\z"))
