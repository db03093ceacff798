"""An inverted index of byte trigrams for prefiltering the documents a regex can match.

Each regex is compiled to a Boolean query over trigrams (Cox, 2012). The index is partitioned by
document into segments, each stored as one row with its documents and their posting lists, so
neither indexing nor searching shuffles any text. Trigrams are ASCII case-insensitive.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickerlake.llm.texts import SLICE_BYTES, flat_bytes, iter_text_slices

# Subexpressions that expand to more literals than this are treated as unknown, which only makes
# the query less selective.
_MAX_EXPANSIONS = 16
# With re.IGNORECASE but not re.ASCII, these letters also match non-ASCII characters.
_NON_ASCII_FOLDING_LETTERS = "iks"


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and nested queries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: tuple["bytes | Query", ...]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        term_trigrams = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*term_trigrams)


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable["bytes | Query"]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    queries = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _query_for_literals(literals: set[str]) -> Query:
    encoded = sorted(text.encode(errors="surrogatepass").lower() for text in literals)
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in encoded
    )


def _expand_character_class(members: list, flags: int) -> set[str] | None:
    """Expand a character class, or return None if it is unsupported, too large or unsafe to fold."""
    if any(op not in (_parser.LITERAL, _parser.RANGE) for op, _ in members):
        return None
    ranges = [
        (value, value) if op == _parser.LITERAL else value for op, value in members
    ]
    if sum(high - low + 1 for low, high in ranges) > _MAX_EXPANSIONS:
        return None
    chars = {
        chr(code_point) for low, high in ranges for code_point in range(low, high + 1)
    }
    needs_unicode_folding = any(
        not c.isascii() or c.lower() in _NON_ASCII_FOLDING_LETTERS for c in chars
    )
    return (
        None
        if needs_unicode_folding and flags & re.IGNORECASE and not flags & re.ASCII
        else chars
    )


def _analyze_item(op: int, value, flags: int) -> tuple[set[str] | None, Query]:
    """Return the literals a parsed regex item matches (None if unknown) and its trigram query."""
    if op in (_parser.LITERAL, _parser.IN):
        return (
            _expand_character_class(
                value if op == _parser.IN else [(op, value)], flags
            ),
            MATCH_ALL,
        )
    if op in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {""}, MATCH_ALL
    if op == _parser.SUBPATTERN:
        _, add_flags, del_flags, items = value
        del_flags |= re.ASCII if add_flags & re.UNICODE else 0
        return _analyze_sequence(items, (flags | add_flags) & ~int(del_flags))
    if op == _parser.BRANCH:
        literals, queries = zip(
            *(_analyze_sequence(items, flags) for items in value[1])
        )
        return None if None in literals else set().union(*literals), _any_of(queries)
    if op in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeat, max_repeat, items = value
        literals, query = _analyze_sequence(items, flags)
        if (min_repeat, max_repeat) == (0, 1) and literals:
            return literals | {""}, MATCH_ALL
        return None, query if min_repeat else MATCH_ALL
    return None, MATCH_ALL


def _analyze_sequence(items: Iterable, flags: int) -> tuple[set[str] | None, Query]:
    """Analyze a sequence like `_analyze_item`, concatenating the literals of adjacent items."""
    run_literals, required_queries = {""}, []
    for op, value in items:
        literals, query = _analyze_item(op, value, flags)
        if literals and len(run_literals) * len(literals) <= _MAX_EXPANSIONS:
            run_literals = {
                prefix + suffix for prefix in run_literals for suffix in literals
            }
        else:
            required_queries += [_query_for_literals(run_literals), query]
            run_literals = literals or {""}
    return None if required_queries else run_literals, _all_of(
        [*required_queries, _query_for_literals(run_literals)]
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    parsed = _parser.parse(pattern)
    return _analyze_sequence(parsed, parsed.state.flags)[1]


def _build_postings(texts: pa.Array, trigram_mask: np.ndarray) -> pa.Array:
    """Build one map from each trigram in `trigram_mask` to the indices of the texts containing it."""
    data, offsets = flat_bytes(pc.ascii_lower(texts.fill_null("")))
    entries = np.empty(0, np.int64)
    for chunk_start in range(0, len(data), SLICE_BYTES):
        chunk = data[chunk_start : chunk_start + SLICE_BYTES + 2].astype(np.int32)
        doc_ends = offsets[1:] - chunk_start
        trigrams = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        starts = np.flatnonzero(trigram_mask[trigrams])
        doc_indices = doc_ends.searchsorted(starts, "right")
        new_entries = (trigrams[starts].astype(np.int64) << 32 | doc_indices)[
            starts + 3 <= doc_ends[doc_indices]
        ]
        entries = np.sort(np.concatenate([entries, new_entries]))
        entries = entries[np.diff(entries, prepend=-1) > 0]
    keys, list_starts = np.unique(entries >> 32, return_index=True)
    posting_lists = pa.ListArray.from_arrays(
        np.append(list_starts, len(entries)), entries.astype(np.int32)
    )
    return pa.MapArray.from_arrays(
        [0, len(keys)], pa.array(keys, pa.int32()), posting_lists
    )


def build_index(
    docs_df: DataFrame, include_trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Index the `text` column into segments of `postings` and `docs` (the unmodified input rows).

    Persist the result to search it with other patterns later. For a one-off search, pass
    `include_trigrams` to index only the trigrams that its queries reference.
    """

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(1 << 24, include_trigrams is None)
        trigram_mask[
            [int.from_bytes(trigram) for trigram in include_trigrams or ()]
        ] = True
        for batch in iter_text_slices(batches):
            rows = pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
            yield pa.record_batch(
                [_build_postings(batch["text"], trigram_mask), rows],
                ["postings", "docs"],
            )

    schema = StructType.fromDDL("postings map<int, array<int>>").add(
        "docs", ArrayType(docs_df.schema)
    )
    return docs_df.mapInArrow(build_segments, schema)


def candidates(query: Query | bytes) -> Column:
    """Return the indices in a segment's `docs` array of the documents that satisfy the query."""
    if query == MATCH_ALL:
        return F.expr("sequence(0, size(docs) - 1)")
    if isinstance(query, bytes):
        return F.expr(
            f"coalesce(try_element_at(postings, {int.from_bytes(query)}), array())"
        )
    merge = F.array_intersect if query.needs_all else F.array_union
    return reduce(merge, map(candidates, query.terms))
